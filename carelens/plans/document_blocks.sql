-- One row per text block of every page; a page without blocks gives one row with null block fields.
WITH p AS (SELECT filename, unnest(pages) AS p FROM parsed_documents WHERE pages IS NOT NULL),
b AS (
  SELECT filename, p.page_number AS page_number, CAST(coalesce(len(p.blocks), 0) AS INTEGER) AS block_count,
         p.blocks AS blocks FROM p
), withblocks AS (
  SELECT filename, page_number, block_count, CAST(i - 1 AS INTEGER) AS block_index, blocks[i] AS blk
  FROM b, LATERAL (SELECT unnest(range(1, len(blocks) + 1)) AS i) r
  WHERE block_count > 0
)
SELECT filename, page_number, block_count, block_index, blk.text AS text, blk.bbox.x0 AS x0, blk.bbox.y0 AS y0,
       blk.bbox.x1 AS x1, blk.bbox.y1 AS y1 FROM withblocks
UNION ALL
SELECT filename, page_number, block_count, NULL, NULL, NULL, NULL, NULL, NULL FROM b WHERE block_count = 0

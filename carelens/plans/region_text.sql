-- Text of the blocks overlapping each named page region, for every parsed document and region.
WITH d AS (SELECT filename, pages FROM parsed_documents WHERE pages IS NOT NULL),
p AS (
  SELECT d.filename, d.pages, r.name, r.page, r.x, r.y, r.width, r.height FROM d, doc_regions r
)
SELECT filename, name AS region, page,
       regexp_replace(array_to_string(list_transform(list_filter(
           flatten(list_transform(list_filter(pages, lambda pg: pg.page_number = p.page),
                                  lambda pg: coalesce(pg.blocks, []))),
           lambda b: coalesce(b.bbox.x0, 0) < p.x + p.width AND coalesce(b.bbox.x1, 0) > p.x
                 AND coalesce(b.bbox.y0, 0) < p.y + p.height AND coalesce(b.bbox.y1, 0) > p.y),
         lambda b: b.text), ' '), '^\s+|\s+$', '', 'g') AS region_text
FROM p

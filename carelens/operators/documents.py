"""Jobs over text already extracted from benefit statements and lab
reports: flattened blocks, region text, key/value fields, the typed
statement table, prompt text, batch status, page selection and lab flags.

Work inside one document uses Spark's array functions on the document row
itself, so documents are processed where they are read; only steps that
pick one delivery per file name group by file name.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.functions.dates import parse_iso_date
from carelens.functions.text import money_to_double
from carelens.sources.tables import BLOCK

NO_BLOCKS = T.ArrayType(BLOCK, True)


def _strip(c: Column) -> Column:
    """Trim all white space (not only spaces) at both ends."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def blocks(docs: DataFrame) -> DataFrame:
    """One row per text block of every page (pages without blocks: one row)."""
    pages = docs.filter(F.col("pages").isNotNull()).select(
        "filename", F.explode("pages").alias("p")
    )
    blocks_col = F.col("p.blocks")
    return pages.select(
        "filename",
        F.col("p.page_number").alias("page_number"),
        F.when(blocks_col.isNull(), 0).otherwise(F.size(blocks_col)).alias("block_count"),
        F.posexplode_outer(blocks_col).alias("block_index", "b"),
    ).select(
        "filename",
        "page_number",
        "block_count",
        "block_index",
        F.col("b.text").alias("text"),
        F.col("b.bbox.x0").alias("x0"),
        F.col("b.bbox.y0").alias("y0"),
        F.col("b.bbox.x1").alias("x1"),
        F.col("b.bbox.y1").alias("y1"),
    )


def region_text(docs: DataFrame, regions: DataFrame) -> DataFrame:
    """Text of the blocks overlapping each named rectangle, per document.

    The region table is fixed reference data; it is gathered into one small
    array and attached to every document, and each (document, region) text
    is then computed with array functions on the document row -- no join
    on block coordinates and no shuffle of blocks.
    """
    region_list = regions.agg(
        F.collect_list(F.struct("name", "page", "x", "y", "width", "height")).alias("regions")
    )
    d = docs.filter(F.col("pages").isNotNull()).crossJoin(F.broadcast(region_list))

    def overlaps(b: Column, r: Column) -> Column:
        x0 = F.coalesce(b["bbox"]["x0"], F.lit(0.0))
        y0 = F.coalesce(b["bbox"]["y0"], F.lit(0.0))
        x1 = F.coalesce(b["bbox"]["x1"], F.lit(0.0))
        y1 = F.coalesce(b["bbox"]["y1"], F.lit(0.0))
        return (
            (x0 < r["x"] + r["width"])
            & (x1 > r["x"])
            & (y0 < r["y"] + r["height"])
            & (y1 > r["y"])
        )

    def text_for(r: Column) -> Column:
        on_page = F.filter("pages", lambda p: p["page_number"] == r["page"])
        page_blocks = F.flatten(
            F.transform(on_page, lambda p: F.coalesce(p["blocks"], F.array().cast(NO_BLOCKS)))
        )
        hits = F.filter(page_blocks, lambda b: overlaps(b, r))
        joined = F.array_join(F.transform(hits, lambda b: b["text"]), " ")
        return F.struct(
            r["name"].alias("region"), r["page"].alias("page"), _strip(joined).alias("region_text")
        )

    return d.select("filename", F.explode(F.transform("regions", text_for)).alias("t")).select(
        "filename", "t.region", "t.page", "t.region_text"
    )


def first_delivery(docs: DataFrame) -> DataFrame:
    """One row per file name among rows with pages: the earliest delivery.

    Among deliveries of the same time, the one whose first page's text sorts
    first is used.
    """
    cols = [c for c in docs.columns if c != "filename"]
    order = F.struct("extracted_at", F.try_element_at("pages", F.lit(1))["text"], *[c for c in cols if c != "extracted_at"])
    first = F.min_by(F.struct(*cols), order)
    return (
        docs.filter(F.size("pages") > 0)
        .groupBy("filename")
        .agg(first.alias("r"))
        .select("filename", *[F.col(f"r.{c}").alias(c) for c in cols])
    )


def key_values(docs: DataFrame) -> DataFrame:
    """'Key: value' lines of each statement's first page; the last repeat wins."""
    first_page = F.try_element_at("pages", F.lit(1))["text"]
    lines = first_delivery(docs).select(
        "filename", F.posexplode(F.split(_strip(F.coalesce(first_page, F.lit(""))), "\n")).alias("pos", "line")
    )
    pairs = lines.filter(F.instr("line", ":") > 0).select(
        "filename",
        "pos",
        _strip(F.substring_index("line", ":", 1)).alias("key"),
        _strip(F.expr("substring(line, instr(line, ':') + 1)")).alias("value"),
    )
    return pairs.groupBy("filename", "key").agg(F.max_by("value", "pos").alias("value"))


# Statement fields: output column -> exact key on the statement's first page.
EOB_TEXT_FIELDS = {
    "member_name": "Member Name",
    "member_id": "Member ID",
    "claim_number": "Claim Number",
    "provider": "Provider",
    "plan_type": "Plan Type",
    "group_number": "Group Number",
}
EOB_MONEY_FIELDS = {
    "billed_amount": "Billed Amount",
    "allowed_amount": "Allowed Amount",
    "plan_paid": "Plan Paid",
    "you_owe": "You Owe",
}
EOB_DATE_FIELD = ("date_of_service", "Date of Service")


def eob_structured(docs: DataFrame) -> DataFrame:
    """One typed row per statement with a first page: text fields, date of service, money."""
    kv = key_values(docs)
    wanted = list(EOB_TEXT_FIELDS.values()) + list(EOB_MONEY_FIELDS.values()) + [EOB_DATE_FIELD[1]]
    fields = kv.filter(F.col("key").isin(wanted)).groupBy("filename").agg(
        *[F.max(F.when(F.col("key") == k, F.col("value"))).alias(k) for k in wanted]
    )
    parsed = first_delivery(docs).select("filename", "extracted_at")
    rows = parsed.join(fields, "filename", "left")
    return rows.select(
        F.col("filename").alias("source_file"),
        F.col("extracted_at").alias("parsed_at"),
        F.col("`Member Name`").alias("member_name"),
        F.col("`Member ID`").alias("member_id"),
        F.col("`Claim Number`").alias("claim_number"),
        parse_iso_date(F.col("`Date of Service`")).alias("date_of_service"),
        F.col("`Provider`").alias("provider"),
        *[money_to_double(F.col(f"`{k}`")).alias(c) for c, k in EOB_MONEY_FIELDS.items()],
        F.col("`Plan Type`").alias("plan_type"),
        F.col("`Group Number`").alias("group_number"),
    )


def prompt_text(docs: DataFrame) -> DataFrame:
    """One prompt per parsed statement: header, parse facts, each page."""
    header = F.array(
        F.concat(F.lit("# Document: "), F.coalesce("filename", F.lit(""))),
        F.concat(
            F.lit("Parsed: "),
            F.coalesce("extracted_at", F.lit("")),
            F.lit(" | Pages: "),
            F.coalesce(F.col("total_pages").cast("string"), F.lit("")),
            F.lit(" | Chars: "),
            F.coalesce(F.col("total_chars").cast("string"), F.lit("")),
        ),
        F.lit(""),
    )
    per_page = F.flatten(
        F.transform(
            "pages",
            lambda p: F.array(
                F.concat(F.lit("## Page "), F.coalesce(p["page_number"].cast("string"), F.lit(""))),
                F.coalesce(p["text"], F.lit("")),
                F.lit(""),
            ),
        )
    )
    return docs.filter(F.col("pages").isNotNull()).select(
        "filename", F.array_join(F.concat(header, per_page), "\n").alias("prompt")
    )


def batch_status(docs: DataFrame) -> DataFrame:
    """Per parsed file: success or failure, pages, characters and error."""
    failed = F.col("parse_error").isNotNull() | F.col("pages").isNull()
    return docs.select(
        "filename",
        F.when(failed, "failed").otherwise("success").alias("status"),
        F.coalesce("total_pages", F.lit(0)).alias("pages"),
        F.coalesce("total_chars", F.lit(0)).cast("bigint").alias("chars"),
        F.col("parse_error").alias("error"),
    )


def parse_page_ranges(ranges: str) -> list[tuple[int, int]]:
    """'1-5,10,15-20' -> [(1, 5), (10, 10), (15, 20)]; white space ignored."""
    out = []
    for item in re.sub(r"\s+", "", ranges).split(","):
        if not item:
            continue
        if "-" in item:
            a, b = item.split("-", 1)
            out.append((int(a), int(b)))
        else:
            out.append((int(item), int(item)))
    return out


def select_pages(docs: DataFrame, ranges: str = "1,3-4") -> DataFrame:
    """Pages whose number lies in the given ranges (a > b selects nothing).

    The ranges become a predicate, so a wide range costs nothing extra.
    """
    spans = parse_page_ranges(ranges)
    n = F.col("p.page_number")
    keep = F.lit(False)
    for a, b in spans:
        keep = keep | n.between(a, b)
    return (
        docs.filter(F.col("pages").isNotNull())
        .select("filename", F.explode("pages").alias("p"))
        .filter(keep)
        .select("filename", n.alias("page_number"), F.col("p.text").alias("text"))
    )


_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"


def lab_results(docs: DataFrame) -> DataFrame:
    """Typed lab results with HIGH / LOW / NORMAL flags from lab-report pages.

    A lab page starts with the line 'Lab Results'; its column header starts
    with 'Test '.  In each other line the first number is the value, the
    words before it the test, the last token the reference range and the
    tokens between value and range the unit.
    """
    pages = first_delivery(docs).select("filename", F.explode("pages").alias("p"))
    lines = pages.select(
        "filename",
        F.col("p.page_number").alias("page_number"),
        F.split(F.coalesce(F.col("p.text"), F.lit("")), "\n").alias("lines"),
    ).filter(_strip(F.element_at("lines", 1)) == "Lab Results")
    body = lines.select(
        "filename", "page_number", F.explode(F.slice("lines", 2, F.size("lines"))).alias("line")
    ).filter(~F.col("line").startswith("Test "))
    tokens = F.filter(F.split(_strip(F.col("line")), " "), lambda t: t != "")
    parts = body.select("filename", "page_number", tokens.alias("tok")).withColumn(
        "i", F.array_position(F.transform("tok", lambda t: t.rlike(_NUMBER)), True).cast("int")
    ).filter(F.col("i") > 0)
    n = F.size("tok")
    rng = F.element_at("tok", -1)
    low = F.when(rng.rlike(r"^-?[0-9.]+-[0-9.]+$"), F.regexp_extract(rng, r"^(-?[0-9.]+)-", 1).try_cast("double"))
    high = (
        F.when(rng.rlike(r"^-?[0-9.]+-[0-9.]+$"), F.regexp_extract(rng, r"-([0-9.]+)$", 1).try_cast("double"))
        .when(rng.rlike(r"^<[0-9.]+$"), F.regexp_extract(rng, r"^<([0-9.]+)$", 1).try_cast("double"))
    )
    out = parts.select(
        "filename",
        "page_number",
        F.array_join(F.slice("tok", 1, F.col("i") - 1), " ").alias("test"),
        F.element_at("tok", F.col("i")).try_cast("double").alias("value"),
        F.when(n - F.col("i") - 1 > 0, F.array_join(F.slice("tok", F.col("i") + 1, n - F.col("i") - 1), " "))
        .otherwise(F.lit(""))
        .alias("unit"),
        rng.alias("range_text"),
        low.alias("low"),
        high.alias("high"),
    )
    return out.withColumn(
        "flag",
        F.when(F.col("value") > F.col("high"), "HIGH")
        .when(F.col("low").isNotNull() & (F.col("value") < F.col("low")), "LOW")
        .otherwise("NORMAL"),
    )

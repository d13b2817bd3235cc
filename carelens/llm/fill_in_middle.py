"""Fill-in-the-middle training texts: cut each document in three and move its middle to the end."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.sources.tables import read_table

#: One code point, line ends included.  Another unit must be a single element of a regular expression
#: (a class or a group) and match everywhere, so that matches follow each other without gaps.
CODE_POINT = "."
#: Units counted as one match, so that counting a long text does not keep every unit in memory.
BLOCK = 256


@dataclass(frozen=True)
class MiddleFormat:
    """The marks before prefix, suffix and middle, and how many percent of the texts get which form.

    A mark's first character must not come again in any mark; that way no
    mark can arise where a part of the text meets one.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    changed_percent: int = 90
    suffix_first_percent: int = 20

    def __post_init__(self) -> None:
        begun = sum(other.startswith(mark) for mark in self.marks for other in self.marks)
        if begun > 3 or any(mark[0] in other[1:] for mark in self.marks for other in self.marks):
            raise ValueError("no mark may begin another one, and their first characters may only start a mark")

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


def _literal(text: str) -> str:
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def _inserted(text: str) -> str:
    """``text`` as the replacement part of a regular expression."""
    return text.replace("\\", "\\\\").replace("$", "\\$")


def count_units(text: Column, unit: str = CODE_POINT) -> Column:
    """How often ``unit`` fits into ``text``: whole blocks first, then what is left after them."""
    block = F.lit(f"(?s){unit}{{{BLOCK}}}+")
    rest = F.regexp_replace(text, block, F.lit(""))
    return F.regexp_count(text, block).cast("long") * BLOCK + F.regexp_count(rest, F.lit(f"(?s){unit}"))


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = CODE_POINT, form: MiddleFormat = MiddleFormat(), epoch: int = 1) -> DataFrame:
    """Reorder every text so that a model learns to fill a gap between two given parts.

    Both cuts and the form follow from the id and ``epoch`` alone, so a
    rerun gives the same texts and another epoch other ones.  A text of n
    units is cut after a and b of them.  One regular expression per row, with
    the quantifiers ``{a}+`` and ``{b - a}+``, captures the three parts in a
    single match that never backtracks.

    Returns per row: ``id_col``, ``n`` (units), ``form``, ``prefix_chars``,
    ``middle_chars`` (in units) and ``output``.  ``psm`` puts the middle
    last; ``spm`` also puts the suffix first.  ``plain`` leaves the text as it
    is and has no cuts: a share of all texts, empty ones, and those that
    contain a mark.  Null texts count as empty.  A null id is hashed as the
    empty text.  Repeated rows give repeated results; other columns are
    ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{epoch}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)

    def number(i: int) -> Column:
        return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("body"), *(number(i).alias(f"h{i}") for i in range(4)))
    counted = texts.withColumn("n", count_units(F.col("body"), unit))
    marked = F.lit(False)
    for mark in form.marks:
        marked = marked | F.contains("body", F.lit(mark))
    plain = (F.col("body") == "") | marked | (F.col("h2") % 100 >= form.changed_percent)
    first, second = F.col("h0") % (F.col("n") + 1), F.col("h1") % (F.col("n") + 1)
    cut = counted.select(
        "id",
        "body",
        "n",
        F.when(plain, "plain").when(F.col("h3") % 100 < form.suffix_first_percent, "spm").otherwise("psm").alias("form"),
        F.least(first, second).alias("a"),
        F.abs(first - second).alias("width"),
    )
    pattern = F.format_string(f"(?s)\\A({unit}{{%d}}+)({unit}{{%d}}+)(.*+)\\z", "a", "width")
    prefix, suffix, middle = map(_inserted, form.marks)
    order = F.when(F.col("form") == "psm", f"{prefix}$1{suffix}$3{middle}$2").otherwise(f"{suffix}$3{prefix}$1{middle}$2")
    changed = F.col("form") != "plain"
    return cut.select(
        F.col("id").alias(id_col),
        "n",
        "form",
        F.when(changed, F.col("a")).alias("prefix_chars"),
        F.when(changed, F.col("width")).alias("middle_chars"),
        F.when(changed, F.regexp_replace("body", pattern, order)).otherwise(F.col("body")).alias("output"),
    )


def restore(output: Column, form_name: Column, form: MiddleFormat = MiddleFormat()) -> Column:
    """The text before ``fill_in_middle``, from its output and form."""
    prefix, suffix, middle = map(_literal, form.marks)
    psm = F.regexp_replace(output, F.lit(f"(?s)\\A{prefix}(.*?){suffix}(.*?){middle}(.*+)\\z"), F.lit("$1$3$2"))
    spm = F.regexp_replace(output, F.lit(f"(?s)\\A{suffix}(.*?){prefix}(.*?){middle}(.*+)\\z"), F.lit("$2$3$1"))
    return F.when(form_name == "psm", psm).when(form_name == "spm", spm).otherwise(output)


def reordered_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with digests of the new and the restored text."""
    texts = fill_in_middle(read_table(spark, data_dir, "documents"))
    return texts.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )

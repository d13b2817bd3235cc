"""Release of member data by role: column tags decide what each role sees."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions.dates import parse_iso_date
from carelens.functions.refdata import PHI_COLUMNS
from carelens.functions.text import is_blank, pad_zip_staged

#: Keys of a column's metadata.
SENSITIVITY, COARSER, IDENTIFIER = "sensitivity", "coarser", "identifier"

#: Coarser forms that a column's metadata may name.
COARSER_FORMS = {
    "year": lambda c: F.when(parse_iso_date(c).isNotNull(), F.left(c, F.lit(4))),
    "zip3": lambda c: F.when(~is_blank(c), F.left(pad_zip_staged(c), F.lit(3))),
}


@dataclass(frozen=True)
class Role:
    """What a reader may see.

    Columns with a sensitivity among ``withheld`` are null, or coarser if
    ``coarser`` has their form.  Other columns with such a form are made
    coarser too.  With ``keyed`` identifiers are replaced by keys.
    """

    name: str
    withheld: frozenset[str] = frozenset()
    coarser: frozenset[str] = frozenset()
    keyed: bool = False


ROLES = (
    Role("care"),
    Role("analyst", withheld=frozenset({"PHI"}), coarser=frozenset({"year"})),
    Role("partner", withheld=frozenset({"PHI"}), coarser=frozenset({"year", "zip3"}), keyed=True),
)


def tag_eligibility(raw: DataFrame) -> DataFrame:
    """Raw eligibility rows with the data contract's tags as column metadata."""
    tags = {c: {SENSITIVITY: "PHI"} for c in PHI_COLUMNS}
    tags["dob"][COARSER] = "year"
    tags |= {"zip_code": {COARSER: "zip3"}, "mem_id": {IDENTIFIER: True}, "subscriber_id": {IDENTIFIER: True}}
    return raw.select(*(F.col(c).alias(c, metadata={SENSITIVITY: "LOW"} | tags.get(c, {})) for c in raw.columns))


def keyed_hash(value: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of a text as hexadecimal digits: equal texts get equal keys that only ``secret`` can compute."""
    block = secret.ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in block)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def release(rows: DataFrame, role: Role, secret: bytes) -> DataFrame:
    """All ``rows`` as ``role`` may see them, by the tags in their columns' metadata.

    A column that gains a tag is treated accordingly without new code; one
    without any tag is withheld from roles that may not see everything.
    ``secret`` has 16 to 64 bytes and must stay with the releasing side;
    blank identifiers stay as they are.
    """
    if not 16 <= len(secret) <= 64:
        raise ValueError("the secret must have 16 to 64 bytes")

    def shown(field) -> Column:
        tags, value = field.metadata, F.col(f"`{field.name}`")
        if tags.get(COARSER) in role.coarser:
            return COARSER_FORMS[tags[COARSER]](value)
        if role.withheld and tags.get(SENSITIVITY) in {None, *role.withheld}:
            return F.lit(None).cast(field.dataType)
        if role.keyed and tags.get(IDENTIFIER):
            return F.when(is_blank(value), value).otherwise(keyed_hash(value, secret))
        return value

    return rows.select(F.lit(role.name).alias("role"), *(shown(f).alias(f.name) for f in rows.schema))

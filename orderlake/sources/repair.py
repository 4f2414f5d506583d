"""Repair landing lines whose meaning is clear although their format is wrong.

Formatting faults keep whole orders out of bronze.  Four of them can be undone
without a guess, in this order: a field under a differently cased name, a
number in quotes, an amount with more than two decimals, and a day-first date.
The repaired payload must then pass the same rules as any other line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.sources.landing import INTEGER_TYPES, LANDING_FIELDS, classified_payload, parsed_payload

NUMBER_FIELDS = ("order_id", "customer_id", "amount")
DAY_FIRST_PATTERN = r"^(\d{2})/(\d{2})/(\d{4})$"


def _text(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def _named_field(fields: Column, name: str) -> Column:
    """The field of this name or, if there is none, the only one whose name differs in case."""
    names = F.map_keys(fields)
    alike = F.filter(names, lambda found: F.lower(found) == name)
    chosen = F.when(F.array_contains(names, name), F.lit(name)).when(F.size(alike) == 1, F.try_element_at(alike, F.lit(1)))
    return F.try_element_at(fields, chosen)


def _unquoted(value: Column) -> Column:
    """The number that a string holds; anything else as it is."""
    number = F.try_parse_json(F.regexp_replace(_text(value), r"^\s+|\s+$", ""))
    is_number = _kind(number).isin(*INTEGER_TYPES, "DOUBLE") | _kind(number).startswith("DECIMAL")
    return F.when((_kind(value) == "STRING") & F.coalesce(is_number, F.lit(False)), number).otherwise(value)


def _two_decimals(value: Column) -> Column:
    """A number with more than two decimals, rounded to two, halves away from zero.

    Only the third decimal decides, so the text is cut there before rounding.
    """
    cut = F.regexp_replace(_text(value), r"(\.\d{3})\d+$", "$1").try_cast("decimal(38,3)")
    exact = _text(value).try_cast("decimal(38,18)")
    longer = _kind(value).rlike(r"^DECIMAL\(\d+,([3-9]|\d\d)\)$") | ((_kind(value) == "DOUBLE") & (exact != F.round(exact, 2)))
    return F.when(longer, F.round(cut, 2).cast("variant")).otherwise(value)


def _year_first(value: Column) -> Column:
    text = _text(value)
    turned = F.regexp_replace(text, DAY_FIRST_PATTERN, "$3-$2-$1").cast("variant")
    return F.when((_kind(value) == "STRING") & text.rlike(DAY_FIRST_PATTERN), turned).otherwise(value)


def _bound(value: Column, *steps) -> Column:
    """Apply the steps in turn; each sees the result of the one before as a single value."""
    values = F.array(value)
    for step in steps:
        values = F.transform(values, step)
    return values[0]


def _repaired(payload: Column) -> Column:
    """The expected fields of a JSON object, each repaired as far as it can be."""
    fields = F.try_variant_get(payload, "$", "map<string,variant>")
    steps = {name: [] for name in LANDING_FIELDS}
    for name in NUMBER_FIELDS:
        steps[name].append(_unquoted)
    steps["amount"].append(_two_decimals)
    steps["order_date"].append(_year_first)
    repaired = [x for name in LANDING_FIELDS for x in (F.lit(name), _bound(_named_field(fields, name), *steps[name]))]
    return F.when(fields.isNotNull(), F.to_variant_object(F.create_map(*repaired)))


def classify_repaired(lines: DataFrame) -> DataFrame:
    """Repair each line's payload; add the bronze fields and ``reason`` (null if the line is good now)."""
    found = _bound(parsed_payload("payload"), _repaired, classified_payload)
    return lines.drop("reason").withColumn("_p", found).select(*[c for c in lines.columns if c != "reason"], "_p.*")

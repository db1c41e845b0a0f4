"""Cleaning of values that arrive as loosely typed text or JSON.

All helpers are built from Spark expressions (VARIANT access, ``try_cast``,
regular expressions), so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese month names, January to December.
MONTHS_PT = (
    "janeiro", "fevereiro", "março", "abril", "maio", "junho",
    "julho", "agosto", "setembro", "outubro", "novembro", "dezembro",
)


def json_type(doc: Column, path: str) -> Column:
    """Type name of the JSON value at ``path`` ('STRING', 'BIGINT', 'OBJECT<...>', ...).

    ``doc`` is a VARIANT column (see ``F.try_parse_json``); a missing path or an
    unparsable document gives null, a JSON null gives 'VOID'.
    """
    return F.schema_of_variant(F.try_variant_get(doc, path, "variant"))


def json_text(doc: Column, path: str) -> Column:
    return F.try_variant_get(doc, path, "string")


def is_json_number(type_name: Column) -> Column:
    return (
        type_name.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
        | type_name.startswith("DECIMAL")
    )


def clean_year(doc: Column, path: str, low: int = 1900, high: int = 2100) -> Column:
    """Year at ``path`` as an int in [low, high], else null.

    Digit-only text converts; a JSON number is truncated toward zero; masked
    text ('****', '20**') and text such as '2020.0' are null.
    """
    t = json_type(doc, path)
    text = json_text(doc, path)
    from_text = F.when(text.rlike("^[0-9]+$"), text.try_cast("int"))
    num = F.try_variant_get(doc, path, "double")
    year = (
        F.when(t == "STRING", from_text)
        .when(is_json_number(t) & (num >= low) & (num < high + 1), num.cast("int"))
    )
    return F.when(year.between(low, high), year)


def parse_brl(text: Column) -> Column:
    """'R$ 1.234,56' -> 1234.56 as decimal(15,2); unparseable text gives null."""
    cleaned = F.regexp_replace(F.regexp_replace(F.trim(F.regexp_replace(text, r"R\$", "")),
                                                r"\.", ""), ",", ".")
    return cleaned.try_cast("decimal(15,2)")


def parse_reference_month(text: Column) -> tuple[Column, Column]:
    """'março de 2025' -> (3, 2025). Each part is null on its own failure.

    The lower-cased text must split on ' de ' into exactly two parts.
    """
    parts = F.split(F.lower(text), " de ")
    ok = F.size(parts) == 2
    month_name = F.trim(F.get(parts, 0))
    year_text = F.trim(F.get(parts, 1))
    names = F.array(*[F.lit(m) for m in MONTHS_PT])
    idx = F.array_position(names, month_name)
    month = F.when(ok & (idx > 0), idx.cast("int"))
    year = F.when(ok, year_text.try_cast("int"))
    return month, year


def title_case(text: Column) -> Column:
    """Upper-case a letter after any non-letter, lower-case it after a letter.

    'ONIX 1.0 12v flex/aut.' -> 'Onix 1.0 12V Flex/Aut.'
    """
    lowered = F.lower(text)
    # Split before every letter that follows a non-letter (or starts the text),
    # capitalise the first character of each piece, and glue them back.
    pieces = F.split(lowered, r"(?<![\p{L}])(?=\p{L})")
    capped = F.transform(pieces, lambda s: F.concat(F.upper(F.substring(s, 1, 1)),
                                                    F.substring(s, 2, 1 << 30)))
    return F.when(text.isNotNull(), F.array_join(capped, ""))

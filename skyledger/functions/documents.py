"""JSON parsing for weather API responses.

There are two parsing paths, which give consistent results. Nearly all bodies contain no nulls and match
the schema, so they take the fast path of a single ``from_json`` call. The rest fall back to Spark's
variant type. That is several times slower, but it validates each value independently and distinguishes
a missing key (which may take a default) from an explicit null (which never does).

Both parsers stop after the first value and would read ``404 Not Found`` as a number. Each body is
therefore wrapped in an array and followed by a sentinel. The marker is random, so no body can spoof it.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions import matching_names_sql
from skyledger.schema import DOUBLE, STRING, Field

# Sections that must be JSON objects. For the ``weather`` array, only the first element is checked.
REQUIRED_SECTIONS = ("coord", "weather", "main", "wind", "clouds", "sys")
# This section may be missing, but must be an object if present.
OPTIONAL_SECTION = "rain"

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'misfit')"""
_MARKER = f"mark_{uuid.uuid4().hex[:16]}"
# Stricter than a cast, which accepts strings such as "NaN" and "72F" as numbers.
_NUMBER_PATTERN = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"


def parse_body(body_col: str, fields: Sequence[Field]) -> Column:
    """Parse the JSON in ``body_col`` into ``is_json``, ``bad_sections`` and one column per field.

    ``bad_sections`` lists the missing or malformed sections, and is '' for a well-formed document. The
    result is a generator expression, which blocks predicate pushdown so each body is parsed only once.
    """
    typed_sql = f"""from_json(
        CASE WHEN NOT contains({body_col}, 'null') THEN concat('{{"{_MARKER}":[', {body_col}, ',null]}}') END,
        '{_MARKER} array<{_document_schema(fields)}>, misfit string', {_STRICT_JSON_OPTIONS})"""
    variant_sql = f"""try_parse_json(concat('[', {body_col}, ',"{_MARKER}"]'))"""
    return F.inline(
        F.expr(
            f"""transform(array({typed_sql}), typed -> IF(
                typed.misfit IS NULL AND array_size(typed.{_MARKER}) = 2 AND get(typed.{_MARKER}, 1) IS NULL,
                {_parse_typed_sql(fields)},
                transform(array({variant_sql}), document -> {_parse_variant_sql(fields)})[0]))"""
        )
    )


def extract_condition_names(body_col: str) -> Column:
    """Extract the condition name from each element of the ``weather`` array, or null for an element without one."""

    def extract_name(element: Column) -> Column:
        main = F.try_variant_get(element, "$.main", "variant")
        return F.when(
            F.schema_of_variant(main) == "STRING",
            F.nullif(main.cast("string"), F.lit("")),
        )

    return F.transform(
        F.from_json(body_col, "weather array<variant>")["weather"], extract_name
    )


def _reading_struct_sql(
    is_json: str, section_errors: dict[str, str], field_exprs: dict[str, str]
) -> str:
    columns = {
        "is_json": is_json,
        "bad_sections": matching_names_sql(section_errors),
        **field_exprs,
    }
    return f"struct({', '.join(f'{expr} AS {name}' for name, expr in columns.items())})"


def _document_schema(fields: Sequence[Field]) -> str:
    """Build the DDL schema for the fast path, with all sections but only the leaf fields in ``fields``."""

    def build_field_ddls(section: str) -> list[str]:
        return [
            f"`{field.key}`: {field.type.simpleString()}"
            for field in fields
            if field.section == section
        ]

    section_names = (
        *REQUIRED_SECTIONS,
        OPTIONAL_SECTION,
        *(field.section for field in fields if field.section),
    )
    section_types = {
        name: f"struct<{', '.join(build_field_ddls(name))}>" for name in section_names
    }
    section_types["weather"] = f"array<{section_types['weather']}>"
    top_level_fields = build_field_ddls("") + [
        f"{name}: {section_type}" for name, section_type in section_types.items()
    ]
    return f"struct<{', '.join(top_level_fields)}>"


def _parse_typed_sql(fields: Sequence[Field]) -> str:
    """Build SQL that extracts a reading on the fast path, where null always means a missing key."""

    def section_sql(name: str) -> str:
        document = f"typed.{_MARKER}[0]"
        return {"": document, "weather": f"get({document}.weather, 0)"}.get(
            name, f"{document}.{name}"
        )

    def field_sql(field: Field) -> str:
        value_sql = f"{section_sql(field.section)}.`{field.key}`"
        return (
            value_sql
            if field.default is None
            else f"coalesce({value_sql}, {field.default!r})"
        )

    section_errors = {
        name: f"{section_sql(name)} IS NULL" for name in REQUIRED_SECTIONS
    }
    return _reading_struct_sql(
        "true", section_errors, {field.name: field_sql(field) for field in fields}
    )


def _parse_variant_sql(fields: Sequence[Field]) -> str:
    """Build SQL that extracts a reading from any body. Numeric fields cast quoted numbers; other text becomes null."""

    def extract_sql(path: str, sql_type: str) -> str:
        return f"try_variant_get(document, '$[0].{path}', '{sql_type}')"

    def is_not_object_sql(section: str) -> str:
        return f"{extract_sql('weather[0]' if section == 'weather' else section, 'struct<>')} IS NULL"

    def field_sql(field: Field) -> str:
        string_sql = extract_sql(field.path, "string")
        double_sql = (
            f"try_cast(regexp_extract({string_sql}, r'{_NUMBER_PATTERN}', 0) AS DOUBLE)"
        )
        bigint_sql = f"coalesce({extract_sql(field.path, 'bigint')}, try_cast({double_sql} AS BIGINT))"
        value_sql = {STRING: string_sql, DOUBLE: double_sql}.get(field.type, bigint_sql)
        return (
            value_sql
            if field.default is None
            else f"IF({extract_sql(field.path, 'variant')} IS NULL, {field.default!r}, {value_sql})"
        )

    section_errors = {name: is_not_object_sql(name) for name in REQUIRED_SECTIONS}
    section_errors[OPTIONAL_SECTION] = (
        f"{extract_sql(OPTIONAL_SECTION, 'variant')} IS NOT NULL AND {is_not_object_sql(OPTIONAL_SECTION)}"
    )
    is_json = f"try_variant_get(document, '$[1]', 'string') <=> '{_MARKER}'"
    return _reading_struct_sql(
        is_json, section_errors, {field.name: field_sql(field) for field in fields}
    )

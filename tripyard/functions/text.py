"""String helpers for column names, filenames and CSV parsing."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.functions import ColumnOrName, as_column

PATH_SEPARATOR = "__"

_CAMEL_CASE_BOUNDARY = r"(?<=[a-z0-9])(?=[A-Z])"
_INVALID_NAME_CHARS = r"[^a-z0-9_]"
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def path_name(keys: Iterable[str]) -> str:
    """Convert a key path to a snake_case name, e.g. ``dryMass``, ``kg`` to ``dry_mass__kg``."""
    underscored = re.sub(_CAMEL_CASE_BOUNDARY, "_", PATH_SEPARATOR.join(keys))
    return re.sub(_INVALID_NAME_CHARS, "_", underscored.lower())


def snake_case(text: ColumnOrName) -> Column:
    """Convert a column of joined keys to snake_case, using the same rules as :func:`path_name`."""
    text = as_column(text)
    underscored = F.regexp_replace(text, _CAMEL_CASE_BOUNDARY, "_")
    normalized = F.regexp_replace(F.lower(underscored), _INVALID_NAME_CHARS, "_")
    return F.when(text.rlike(r"^[a-z0-9_]*+\z"), text).otherwise(normalized)


def quoted(*names: str) -> str:
    """Quote a column or nested field name for SQL. Names may contain dots, spaces or backticks."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def sql_string(text: str) -> str:
    """Encode a string as a SQL expression. Hex needs no escaping, regardless of parser settings."""
    return f"string(x'{text.encode().hex()}')"


def file_stem(filename: ColumnOrName) -> Column:
    """Return the part of a filename before the first dot."""
    return F.substring_index(filename, ".", 1)


def is_valid_filename(filename: ColumnOrName) -> Column:
    """Check that a filename is at most 255 bytes and contains no slash or NUL."""
    return (F.octet_length(filename) <= 255) & ~as_column(filename).rlike(r"[/\x00]")


def parse_csv_line(line: ColumnOrName) -> Column:
    """Split a CSV line into fields (null if empty). Return null on unclosed or misplaced quotes."""
    terminated_line = F.concat(as_column(line), F.lit(","))

    def unquote(field: Column) -> Column:
        return F.nullif(F.regexp_replace(field, r'^"|"\z|"(")', "$1"), F.lit(""))

    fields = F.regexp_extract_all(terminated_line, F.lit(f"({_CSV_FIELD_PATTERN}),"), 1)
    return F.when(
        terminated_line.rlike(rf"^(?:{_CSV_FIELD_PATTERN},)++\z"),
        F.transform(fields, unquote),
    )

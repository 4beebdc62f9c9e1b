"""Download counters stored as JSON text in the settings history.

``APP_DOWNLOADS`` holds a JSON object from platform key to a cumulative
count.  Counts arrive as quoted text or bare numbers, and old loads hold cut
off documents and counts formatted like ``"12,345"``.  These expressions
decide, entirely inside the JVM, whether a document is a *strict* JSON object
and whether each value is a count:

* A strict object has double-quoted names, no repeated top-level name, no
  ``NaN``/``Infinity``, no leading zeros, and nothing after the closing brace.
  Spark's JSON reader stops after the first value, so the document is parsed
  in an array in front of its own hash.  The hash must come second: no
  document can hold it, so one that closes the array early is found out.
* A count is a JSON number or string made of an optional minus sign and
  ASCII digits that fits in a ``bigint``.  JSON ``null`` is "no count".

Strict callers turn a bad document or count into a task failure with
:func:`pyspark.sql.functions.raise_error`; lenient callers skip the document
or null the count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Settings row that carries the download counters.
DOWNLOADS_METRIC = "APP_DOWNLOADS"
# Platform labels the download report leaves out (exact, case-sensitive).
EXCLUDED_PLATFORMS: tuple[str, ...] = ("Roku", "Vidaa")

COUNT_PATTERN = r"^-?[0-9]+\z"

_STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def is_blank_document(doc: Column | str) -> Column:
    """NULL or empty text: a document with no entries that is not an error."""
    d = _c(doc)
    return d.isNull() | (d == F.lit(""))


def strict_object(doc: Column | str) -> Column:
    """The document as ``map<string,string>``, or NULL unless it is a strict JSON object.

    Values keep their JSON text (``"12"`` and ``12`` both give ``12``; nested
    values give their JSON text; JSON ``null`` gives NULL).
    """
    d = _c(doc)
    keys = F.json_object_keys(d)
    unique_keys = F.size(keys) == F.size(F.array_distinct(keys))
    seal = F.sha2(d.cast("binary"), 256)
    wrapped = F.from_json(F.concat(F.lit("["), d, F.lit(',{"k":"'), seal, F.lit('"}]')), "array<map<string,string>>",
                          _STRICT_JSON)
    single = F.coalesce((F.size(wrapped) == 2) & (F.try_element_at(F.get(wrapped, 1), F.lit("k")) == seal), F.lit(False))
    # Parse only documents whose top-level names are unique, so that building
    # the map never meets a duplicate key.
    return F.when(unique_keys, F.when(single, F.get(wrapped, 0)))


def document_is_malformed(doc: Column | str) -> Column:
    """True for non-blank text that is not a strict JSON object."""
    return ~is_blank_document(doc) & strict_object(doc).isNull()


def count_value(value: Column | str) -> Column:
    """The count as bigint, or NULL when the value is JSON null or not a count."""
    v = _c(value)
    return F.when(v.rlike(COUNT_PATTERN), v.try_cast("bigint"))


def is_bad_count(value: Column | str) -> Column:
    """True for a value that is neither JSON null nor a count."""
    v = _c(value)
    return v.isNotNull() & count_value(v).isNull()


def counter_label(key: Column | str) -> Column:
    """Report label of a counter key: every ``_`` becomes a space."""
    return F.replace(_c(key), F.lit("_"), F.lit(" "))


def fail_on(condition: Column, message: str, value: Column) -> Column:
    """Evaluate to ``value``; fail the task with ``message`` when ``condition`` holds."""
    return F.when(condition, F.raise_error(F.lit(message))).otherwise(value)

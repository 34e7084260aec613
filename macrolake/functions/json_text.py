"""Reading arrays of objects out of JSON text, strictly and element by element."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _enclosed(body: Column, kind: T.DataType) -> Column:
    """``body`` parsed as ``kind``: the only item of the list ``text`` in an object of ours.

    The parser stops after the first complete value, so text after it would pass unseen.
    Inside the list such text is an error, or a second item, or the field ``end`` after the
    list is never reached.
    """
    schema = T.StructType([T.StructField("text", T.ArrayType(kind)), T.StructField("end", T.IntegerType())])
    return F.from_json(F.concat(F.lit('{"text":['), body, F.lit('],"end":1}')), schema, _OPTIONS)


def _is_whole(parsed: Column) -> Column:
    """Whether `_enclosed` found one value of its kind and nothing else."""
    return parsed.getField("end").isNotNull() & (F.size(parsed.getField("text")) == 1)


def is_json(body: Column) -> Column:
    """Whether ``body`` is one JSON value and nothing else; false for NULL."""
    return F.coalesce(_is_whole(_enclosed(body, T.StringType())), F.lit(False))


def object_array(body: Column, path: list[str], element: T.StructType) -> Column:
    """The array of ``element`` at ``path`` of a JSON text.

    NULL if the text is not valid JSON or has no array there.  An element that is not an
    object keeps its place, with NULL in every field.  Only bodies that have such elements,
    or no array, are parsed a second time.
    """
    def parse(item: T.DataType) -> Column:
        kind: T.DataType = T.ArrayType(item)
        for name in reversed(path):
            kind = T.StructType([T.StructField(name, kind)])
        return _enclosed(body, kind)

    def found(parsed: Column) -> Column:
        value = F.get(parsed.getField("text"), F.lit(0))
        for name in path:
            value = value.getField(name)
        return value

    one_by_one = F.transform(found(parse(T.StringType())), lambda e: F.from_json(e, element, _OPTIONS))
    # The lambda names the parsed text, so it is parsed once for both its uses.
    return F.element_at(F.transform(F.array(parse(element)), lambda p: F.when(
        _is_whole(p), F.coalesce(found(p), one_by_one))), 1)

"""JSON helpers over text columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _wrapped(text: Column) -> Column:
    # The JSON reader ignores what follows the first object, so the text is read as a field with another one behind it.
    return F.concat(F.lit('{"_object":'), text, F.lit(',"_end":1}'))


def is_json_object(text: Column) -> Column:
    """True when the text is one complete JSON object, false otherwise
    (truncated text, text after the object, arrays, scalars, null)."""
    end = F.from_json(_wrapped(text), "_end int", _STRICT)["_end"]
    return F.coalesce(text.rlike(r"^\s*\{") & (end == 1), F.lit(False))


def parse_objects(df: DataFrame, text: Column, schema: T.StructType, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns and ``_object``, the struct read from JSON ``text``; null
    where the text isn't one complete object.

    Each text is parsed once: a generator (``inline``) unpacks the result, which
    the optimizer doesn't copy into later projections or pushed-down filters, as
    it would a plain ``from_json`` column that several fields refer to."""
    whole = T.StructType([T.StructField("_object", schema), T.StructField("_end", T.IntegerType())])
    parsed = df.select(*keep, F.inline(F.array(F.from_json(_wrapped(text), whole, _STRICT))))
    return parsed.select(*keep, F.when(F.col("_end") == 1, F.col("_object")).alias("_object"))


def json_text_length(text: Column, path: str) -> Column:
    """Character length of the JSON value at ``path``; strings count without
    their quotes, other values as their JSON text."""
    return F.char_length(F.get_json_object(text, path))

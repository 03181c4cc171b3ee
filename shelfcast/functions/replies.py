"""Reading the decision object out of raw language-model replies.

Finding the candidate text is pure Spark (regular expressions): the first fenced
code block if there is one, else the whole reply, then its span from the first
``{`` to the last ``}``.  Deciding whether that span is exactly one JSON object is
the one step Spark's JSON reader cannot do (it accepts trailing text after the
first object), so a small Arrow-batched pandas helper parses the span with the
standard library's strict JSON parser.
"""

from __future__ import annotations

import json
import math
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's helpers to executors by value, so Python workers need only the
# standard library and pandas, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FENCED = r"(?s)```(?:json)?(.*?)```"
OBJECT_SPAN = r"(?s)(\{.*\})"
PARSED_SCHEMA = T.StructType([
    T.StructField("parsed_ok", T.BooleanType()), T.StructField("has_all_fields", T.BooleanType()),
    T.StructField("action", T.StringType()), T.StructField("priority", T.StringType()),
    T.StructField("confidence", T.DoubleType()), T.StructField("reasoning", T.StringType())])
_NUMBER = re.compile(r"[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?")
_INVALID = object()


def candidate_text(text: Column) -> Column:
    """The reply's JSON candidate: first fenced block (or the whole reply), first '{' to last '}'."""
    block = F.when(text.rlike(FENCED), F.regexp_extract(text, FENCED, 1)).otherwise(text)
    return F.regexp_extract(block, OBJECT_SPAN, 1)


def _constant(token: str):
    return math.nan if token == "NaN" else _INVALID


def _confidence(v):
    if isinstance(v, bool) or v is None or v is _INVALID:
        return None
    if isinstance(v, (int, float)):
        f = float(v)
        return f if (math.isfinite(f) or math.isnan(f)) else None
    if isinstance(v, str) and _NUMBER.fullmatch(v.strip()):
        return float(v.strip())
    return None


def _text(v):
    """A text value; half of an escaped surrogate pair becomes a question mark."""
    return v.encode("utf-8", "replace").decode() if isinstance(v, str) else None


def parse_object(span: str | None) -> tuple:
    """``(parsed_ok, has_all_fields, action, priority, confidence, reasoning)`` of one span."""
    if not span:
        return (False, False, None, None, None, None)
    try:
        obj = json.loads(span, parse_constant=_constant, parse_int=float)
    except (ValueError, RecursionError):
        return (False, False, None, None, None, None)
    if not isinstance(obj, dict):
        return (False, False, None, None, None, None)
    action, priority, reasoning = _text(obj.get("action")), _text(obj.get("priority")), _text(obj.get("reasoning"))
    confidence = _confidence(obj.get("confidence"))
    complete = action is not None and priority is not None and reasoning is not None and confidence is not None
    return (True, complete, action, priority, confidence, reasoning)


@F.pandas_udf(PARSED_SCHEMA)
def parse_spans(spans: pd.Series) -> pd.DataFrame:
    rows = [parse_object(s) for s in spans]
    return pd.DataFrame(rows, columns=["parsed_ok", "has_all_fields", "action", "priority", "confidence",
                                       "reasoning"])


def parse_reply(text: Column) -> Column:
    """Struct of the parsed decision fields for a raw reply column (NULL text: not parsed)."""
    return parse_spans(F.coalesce(candidate_text(text), F.lit("")))

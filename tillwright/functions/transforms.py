"""Configurable column transforms driven by string properties.

A step is a mapping of property names to text values, as an ingest service
would hand them over.  String steps use ``stringop.operation`` (names ignore
case), ``stringop.source.column``, ``stringop.dest.column`` and
``stringop.param.<name>``; timestamp steps use ``timestamp.column`` and
``timestamp.granularity``.  A step with an unknown operation, a missing key
or a non-integer parameter is logged and skipped, leaving the table as it
was (``strict=True`` raises instead).  An unknown source column always
raises, and an existing destination column is replaced.  Steps only add
column expressions, so the same chain runs on batch and streaming frames.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions import strings as S
from tillwright.functions.timestamps import stamp

log = logging.getLogger(__name__)

OPERATION = "stringop.operation"
SOURCE = "stringop.source.column"
DEST = "stringop.dest.column"
PARAM = "stringop.param."
TS_COLUMN = "timestamp.column"
TS_GRANULARITY = "timestamp.granularity"


class TransformConfigError(ValueError):
    """A transform step whose properties cannot be applied."""


# operation name (lower case) -> (function, [(param, kind, default)])
_INT, _TEXT = "int", "text"
OPERATIONS = {
    "trim": (S.op_trim, []),
    "ltrim": (S.op_ltrim, []),
    "rtrim": (S.op_rtrim, []),
    "left": (S.op_left, [("length", _INT, 0)]),
    "right": (S.op_right, [("length", _INT, 0)]),
    "substring": (S.op_substring, [("start", _INT, 0), ("length", _INT, 0)]),
    "upper": (S.op_upper, []),
    "toupper": (S.op_upper, []),
    "touppercase": (S.op_upper, []),
    "lower": (S.op_lower, []),
    "tolower": (S.op_lower, []),
    "tolowercase": (S.op_lower, []),
    "replace": (S.op_replace, [("target", _TEXT, ""), ("replacement", _TEXT, "")]),
    "regexreplace": (S.op_regex_replace, [("regex", _TEXT, ""), ("replacement", _TEXT, "")]),
    "padleft": (S.op_pad_left, [("totalLength", _INT, 0), ("padChar", _TEXT, " ")]),
    "padright": (S.op_pad_right, [("totalLength", _INT, 0), ("padChar", _TEXT, " ")]),
}


def _params(props: Mapping[str, str], spec) -> list:
    values = []
    for name, kind, default in spec:
        raw = props.get(PARAM + name)
        if raw is None:
            values.append(default)
        elif kind == _INT:
            try:
                values.append(int(str(raw).strip()))
            except ValueError as exc:
                raise TransformConfigError(f"parameter {name} is not an integer: {raw!r}") from exc
        else:
            values.append(str(raw))
    return values


def string_op(df: DataFrame, operation: str, source: str, dest: str, **params) -> DataFrame:
    """Apply one string operation from ``source`` into ``dest``."""
    props = {OPERATION: operation, SOURCE: source, DEST: dest}
    props.update({PARAM + k: v for k, v in params.items()})
    return apply_step(df, props, strict=True)


def _string_step(df: DataFrame, props: Mapping[str, str]) -> DataFrame:
    source = props.get(SOURCE)
    if source is not None and source not in df.columns:
        raise KeyError(f"unknown source column {source!r}")
    for key in (OPERATION, SOURCE, DEST):
        if not props.get(key):
            raise TransformConfigError(f"missing property {key}")
    op = OPERATIONS.get(str(props[OPERATION]).lower())
    if op is None:
        raise TransformConfigError(f"unknown operation {props[OPERATION]!r}")
    fn, spec = op
    return df.withColumn(props[DEST], fn(F.col(source), *_params(props, spec)))


def _timestamp_step(df: DataFrame, props: Mapping[str, str], as_of) -> DataFrame:
    column = props.get(TS_COLUMN) or "_timestamp"
    granularity = props.get(TS_GRANULARITY) or "millisecond"
    return df.withColumn(column, stamp(granularity, as_of))


def apply_step(df: DataFrame, props: Mapping[str, str], strict: bool = False, as_of=None) -> DataFrame:
    """Apply one configured step, or skip it with a logged error when it is invalid."""
    try:
        if OPERATION in props or SOURCE in props or DEST in props:
            return _string_step(df, props)
        if TS_COLUMN in props or TS_GRANULARITY in props:
            return _timestamp_step(df, props, as_of)
        raise TransformConfigError("step names neither a string operation nor a timestamp")
    except TransformConfigError:
        if strict:
            raise
        log.error("skipping transform step %s", dict(props), exc_info=True)
        return df


def apply_transforms(df: DataFrame, steps: Sequence[Mapping[str, str]], strict: bool = False,
                     as_of=None) -> DataFrame:
    """Apply a chain of configured steps in order."""
    for props in steps:
        df = apply_step(df, props, strict, as_of)
    return df

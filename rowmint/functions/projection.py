"""Build projections with named intermediate expressions and constant lookup arrays."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_STEP_NAME = re.compile(r"__step_(\d+)_\d+")
_STEP_NAME_REGEX = "true"


class _ProjectionStep(NamedTuple):
    """An intermediate column and the conditions under which it must be evaluated."""

    name: str
    conditions: list[str]

    def select_item(self, expression: str) -> str:
        if _STEP_NAME_REGEX in self.conditions:
            return f"{expression} AS {self.name}"
        return f"IF({' OR '.join(self.conditions)}, {expression}, NULL) AS {self.name}"


class ProjectionBuilder:
    """Collects the dependencies of generated expressions and applies them to a DataFrame without a shuffle.

    Vocabularies share one string array and one numeric array, passed to the plan as session variables.
    Each task receives each array once as a single binary block, regardless of how many expressions index it.
    Literals would be duplicated for every reference and printed with every plan.
    """

    def __init__(self) -> None:
        suffix = uuid.uuid4().hex
        self._strings = f"strings_{suffix}"
        self._numbers = f"numbers_{suffix}"
        self._arrays: dict[str, list] = {self._strings: [], self._numbers: []}
        self._starts: dict[tuple, int] = {}
        self._layers: dict[int, dict[str, _ProjectionStep]] = {}
        self._condition = _STEP_NAME_REGEX

    def let(self, expression: str) -> str:
        """Register `expression` as an intermediate column, evaluated once per row, and return its alias."""
        depth = (
            max(
                map(int, _STEP_NAME.findall(f"{self._condition} {expression}")),
                default=0,
            )
            + 1
        )
        layer = self._layers.setdefault(depth, {})
        step = layer.setdefault(
            expression, _ProjectionStep(f"__step_{depth}_{len(layer)}", [])
        )
        if self._condition not in step.conditions:
            step.conditions.append(self._condition)
        return step.name

    @contextmanager
    def only_where(self, condition: str) -> Iterator[None]:
        """Evaluate expressions registered in this block only for rows that satisfy `condition`."""
        self._condition = condition
        try:
            yield
        finally:
            self._condition = _STEP_NAME_REGEX

    def hold(self, values: Sequence[str] | Sequence[int]) -> tuple[str, int]:
        """Register string or integer constants and return their lookup array's name and their start offset."""
        values = tuple(values)
        array_name = self._strings if isinstance(values[0], str) else self._numbers
        if values not in self._starts:
            self._starts[values] = len(self._arrays[array_name])
            self._arrays[array_name] += values
        return array_name, self._starts[values]

    def select(self, df: DataFrame, *expressions: str) -> DataFrame:
        """Apply `df.selectExpr(*expressions)` with this builder's intermediate columns and arrays in scope."""
        with self._declared(df.sparkSession):
            for _, layer in sorted(self._layers.items()):
                df = df.selectExpr(
                    "*",
                    *(
                        step.select_item(expression)
                        for expression, step in layer.items()
                    ),
                )
            return df.selectExpr(*expressions)

    @contextmanager
    def _declared(self, spark: SparkSession) -> Iterator[None]:
        """Declare the arrays as session variables. Analysed plans retain the values, so dropping them on exit is safe."""
        if not self._starts:
            yield
            return
        schema = pa.schema(
            {self._strings: pa.list_(pa.string()), self._numbers: pa.list_(pa.int64())}
        )
        arrays_df = spark.createDataFrame(pa.Table.from_pylist([self._arrays], schema))
        try:
            spark.sql(f"DECLARE {self._strings} ARRAY<STRING>")
            spark.sql(f"DECLARE {self._numbers} ARRAY<BIGINT>")
            spark.sql(
                f"SET VAR ({self._strings}, {self._numbers}) = (SELECT * FROM {{one_row}})",
                one_row=arrays_df,
            )
            yield
        finally:
            for name in self._arrays:
                spark.sql(f"DROP TEMPORARY VARIABLE IF EXISTS {name}")

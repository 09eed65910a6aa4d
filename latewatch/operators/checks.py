"""Declarative data quality checks, evaluated together in a single shuffle.

Every check reduces to value counts: nulls, duplicates, values outside an accepted list, or child values
missing from the parent. Each model is therefore scanned once, the values of its checked columns are counted
alongside those of related columns, and the checks are evaluated on the counts. Models are never joined, and
partial aggregation reduces even a heavily skewed value to one row per task before the shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.text import quote_name
from latewatch.operators.frames import create_literal_df, union_all

# The violation predicate for each kind of check, given a value's row counts in the model and its parent.
_VIOLATION_CONDITIONS = {
    "not_null": "value IS NULL",
    "unique": "value IS NOT NULL AND counts[slot] > 1",
    "accepted_values": "NOT array_contains(accepted, value)",
    "relationships": "value IS NOT NULL AND counts[parent_slot] = 0",
}
# not_null and relationships count failing rows; the other checks count distinct failing values.
_VIOLATION_COUNT_EXPR = (
    "sum(if(check_name IN ('not_null', 'relationships'), n_rows, 1))"
)
_CHECK_KEY_COLUMNS = ("model", "column_name", "check_name")


@dataclass(frozen=True)
class Check:
    """A data quality rule for one column of a model. Create it with one of the four factory functions below."""

    kind: str
    model: str
    column: str
    accepted: tuple[str, ...] = ()
    parent: str | None = None
    parent_column: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in _VIOLATION_CONDITIONS:
            raise ValueError(f"there is no kind of check called {self.kind!r}")


def not_null(model: str, column: str) -> Check:
    return Check("not_null", model, column)


def unique(model: str, column: str) -> Check:
    """Require the column to have no duplicate values. Nulls are ignored."""
    return Check("unique", model, column)


def accepted_values(model: str, column: str, values: Sequence[str | int]) -> Check:
    """Require every value to be one of ``values``. Nulls are ignored."""
    return Check("accepted_values", model, column, accepted=tuple(map(str, values)))


def relationships(
    model: str, column: str, parent: str, parent_column: str | None = None
) -> Check:
    """Require every value to exist in ``parent``, by default in its column of the same name. Nulls are ignored."""
    return Check(
        "relationships",
        model,
        column,
        parent=parent,
        parent_column=parent_column or column,
    )


def find_failing_values(
    checks: Sequence[Check], load_model: Callable[[str], DataFrame]
) -> DataFrame:
    """Return every value that fails a check, as a string, with its row count in the model."""
    _, violations = _find_violations(checks, load_model)
    return violations.select(*_CHECK_KEY_COLUMNS, "value", "n_rows")


def check_results(
    checks: Sequence[Check], load_model: Callable[[str], DataFrame]
) -> DataFrame:
    """Return one row per check, with its violation count. A failing check does not stop the others."""
    checks_df, violations = _find_violations(checks, load_model)
    # Safe to broadcast: at most one row per check.
    violation_counts = F.broadcast(
        violations.groupBy("check").agg(F.expr(f"{_VIOLATION_COUNT_EXPR} AS n"))
    )
    return checks_df.join(violation_counts, "check", "left").selectExpr(
        *_CHECK_KEY_COLUMNS, "coalesce(n, 0) AS violations", "n IS NULL AS passed"
    )


class _ValueCountLayout:
    """Maps each checked column to its position in the value counts.

    A topic groups a column with its parent and with columns of the same name; a slot is its index in that group.
    The aggregation returns one row per topic and value, with a ``counts`` array indexed by slot.
    """

    def __init__(self) -> None:
        self._topics: dict[str, dict[tuple[str, str], int]] = {}

    def add(self, check: Check) -> tuple[int, int, int | None]:
        """Register the check's columns for counting and return its topic, slot and parent slot."""
        topic_name = check.parent_column or check.column
        slots = self._topics.setdefault(topic_name, {})
        slot = slots.setdefault((check.model, check.column), len(slots))
        parent_slot = (
            slots.setdefault((check.parent, topic_name), len(slots))
            if check.parent
            else None
        )
        return list(self._topics).index(topic_name), slot, parent_slot

    def count(
        self, load_model: Callable[[str], DataFrame], null_only_topics: Sequence[int]
    ) -> DataFrame:
        """Return the counts per topic and value. For ``null_only_topics``, only nulls are counted."""
        stack_args_by_model = defaultdict(list)
        for topic, slots in enumerate(self._topics.values()):
            for (model, column), slot in slots.items():
                stack_args_by_model[model].append(
                    f"{topic}, {slot}, string({quote_name(column)})"
                )
        unpivoted = union_all(
            load_model(model).selectExpr(
                f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (topic, slot, value)"
            )
            for model, stack_args in stack_args_by_model.items()
        )
        count_exprs = ", ".join(
            f"count_if(slot = {slot})"
            for slot in range(max(map(len, self._topics.values())))
        )
        filtered = unpivoted.filter(
            F.col("value").isNull() | ~F.col("topic").isin(list(null_only_topics))
        )
        return filtered.groupBy("topic", "value").agg(
            F.expr(f"array({count_exprs}) AS counts")
        )


def _find_violations(
    checks: Sequence[Check], load_model: Callable[[str], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return the check definitions and their violations, the latter with one row per check and failing value."""
    if not checks:
        raise ValueError("there are no checks to run")
    layout = _ValueCountLayout()
    positions = {check: layout.add(check) for check in checks}
    topics = {check: topic for check, (topic, _, _) in positions.items()}
    null_only_topics = set(topics.values()) - {
        topics[check] for check in checks if check.kind != "not_null"
    }
    value_counts = layout.count(load_model, sorted(null_only_topics))
    checks_df = create_literal_df(
        value_counts.sparkSession,
        [
            (check_id, check.model, check.column, check.kind, check.accepted, *position)
            for check_id, (check, position) in enumerate(positions.items())
        ],
        "check int, model string, column_name string, check_name string, accepted array<string>, "
        "topic int, slot int, parent_slot int",
    )
    when_clauses = " ".join(
        f"WHEN '{kind}' THEN {condition}"
        for kind, condition in _VIOLATION_CONDITIONS.items()
    )
    joined = value_counts.join(F.broadcast(checks_df), "topic").selectExpr(
        "*", "counts[slot] AS n_rows"
    )
    return checks_df, joined.filter(
        f"n_rows > 0 AND CASE check_name {when_clauses} END"
    )

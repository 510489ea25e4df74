"""Validate user-supplied states as a batch before inserting any of them. The caller commits."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from wellstead.operators.constraints import check_unique
from wellstead.operators.joins import semi_join
from wellstead.operators.merge import get_rows_to_insert
from wellstead.schema import STATE
from wellstead.sources.exports import write_rejects
from wellstead.sources.inputs import require_columns
from wellstead.sources.warehouse import Warehouse

# Error messages for the state table's constraints, in order of reporting priority.
VIOLATION_MESSAGES = {
    "null_code": "has a null code",
    "null_name": "has a null name",
    "repeated_code": "repeats a code",
    "null_id": "has a null id",
    "repeated_id": "repeats an id",
}
_NOT_NULL_CHECKS = {
    "state_code": "null_code",
    "state_name": "null_name",
    "state_id": "null_id",
}
_UNIQUE_CHECKS = {"state_code": "repeated_code", "state_id": "repeated_id"}


class InvalidStatesError(ValueError):
    """Raised when supplied states violate a constraint of the state table.

    ``fault`` holds the first violation in ``VIOLATION_MESSAGES`` order.
    """

    def __init__(self, violation: str, example: dict):
        super().__init__(
            f"The list of states {VIOLATION_MESSAGES[violation]}: {example}"
        )
        self.fault = violation


def find_state_violations(states: DataFrame) -> DataFrame:
    """Return each row once per violated constraint, named in ``fault``. Duplicate names are valid."""
    violations = {}
    for column in states.columns:
        violations[_NOT_NULL_CHECKS[column]] = states.filter(isnull(column))
        if column in _UNIQUE_CHECKS:
            violations[_UNIQUE_CHECKS[column]] = semi_join(
                states, check_unique(states, [column]), column
            )
    labelled_dfs = (
        df.withColumn("fault", lit(violation)) for violation, df in violations.items()
    )
    return reduce(DataFrame.union, labelled_dfs)


def add_states(warehouse: Warehouse, states: DataFrame) -> None:
    """Validate ``states`` (state_code, state_name) and insert those with new codes.

    New states get the next ids in name order. A supplied ``state_id`` column is used only if the
    state table does not exist yet. If validation fails, nothing is inserted: the invalid rows are
    written to ``rejects/refused_states.parquet`` and ``InvalidStatesError`` is raised.
    """
    require_columns(states.columns, STATE.required, "The list of states")
    use_supplied_ids = STATE.id in states.columns and STATE not in warehouse
    input_dtypes = STATE.dtypes if use_supplied_ids else STATE.dtypes[1:]
    states = states.select(*(col(name).cast(dtype) for name, dtype in input_dtypes))
    _validate_states(states, warehouse.root)
    warehouse.create(STATE)
    if use_supplied_ids:
        warehouse.append(STATE, states)
    else:
        insert_states(warehouse, states)


def insert_states(warehouse: Warehouse, valid_states: DataFrame) -> None:
    """Append states whose codes are not in the table yet. The input must already be valid."""
    new_states = get_rows_to_insert(
        warehouse.states, valid_states, STATE, ["state_name", "state_code"]
    )
    warehouse.append(STATE, new_states)


def _validate_states(states: DataFrame, out_dir: str) -> None:
    invalid_rows = find_state_violations(states)
    violations = {
        violation for (violation,) in invalid_rows.select("fault").distinct().collect()
    }
    if violations:
        violation = min(violations, key=list(VIOLATION_MESSAGES).index)
        rejects = write_rejects(invalid_rows, out_dir, "refused_states")
        example = rejects.filter(col("fault") == violation).drop("fault").first()
        raise InvalidStatesError(violation, example.asDict())

"""Dataset specs: what a dataset reads, how its rows are keyed and where its cells go.

A ``DatasetSpec`` names a dataset, the source table it reads, an optional
predicate that selects its rows from a shared table, its key recipe, its
target cell table and the columns that are delivery metadata rather than
cells.  ``STANDARD_DATASETS`` describes the relation, entity and label
datasets of the standard deployment; callers may build their own specs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellpress.functions import keys

SINGLE = "single"
PAIR_PERIOD = "pair_period"
PAIR_INTERVAL = "pair_interval"
LABEL = "label"

# The delivery partition column of every source table.
PARTITION_COLUMN = "cp"

# Columns that describe a delivery, never stored as cells.
DELIVERY_COLUMNS = ("cp", "load_time")

# The constant column dropped from single-source loads when present.
TABLENAME_COLUMN = "tablename"

# The cell family every load writes.
FAMILY = "f"


class UnknownDatasetError(KeyError):
    """A dataset name that no spec describes."""


class SchemaError(ValueError):
    """A source table that lacks a column its key recipe needs."""


@dataclass(frozen=True)
class KeyRecipe:
    """How a row key is built.

    ``columns`` are, by shape: ``(id,)`` for single; ``(id1, id2, period)``
    for pair-period, where the period may be the partition column ``cp``;
    ``(id1, id2, start, end)`` for pair-interval; ``(node, date)`` for label,
    with ``type_word`` naming the entity type.
    """

    shape: str
    columns: tuple[str, ...]
    type_word: str | None = None

    def __post_init__(self) -> None:
        arity = {SINGLE: 1, PAIR_PERIOD: 3, PAIR_INTERVAL: 4, LABEL: 2}
        if self.shape not in arity:
            raise ValueError(f"unknown key shape {self.shape!r}")
        if len(self.columns) != arity[self.shape]:
            raise ValueError(f"a {self.shape} key takes {arity[self.shape]} columns, got {self.columns}")
        if self.shape == LABEL and not self.type_word:
            raise ValueError("a label key needs a type word")

    @property
    def identifiers(self) -> tuple[str, ...]:
        """The identifier columns; a null in any of them fails a load."""
        if self.shape == SINGLE:
            return self.columns[:1]
        if self.shape == LABEL:
            return self.columns[:1]
        return self.columns[:2]

    @property
    def key_columns(self) -> tuple[str, ...]:
        """Every column the key reads."""
        return self.columns

    def source_columns(self) -> tuple[str, ...]:
        """Key columns the source files must contain (the partition column may come from the path)."""
        return tuple(c for c in self.columns if c != PARTITION_COLUMN)

    def key(self, as_of: int) -> Column:
        c = [F.col(f"`{name}`") for name in self.columns]
        names = self.columns
        if self.shape == SINGLE:
            return keys.key_single(c[0], names[0])
        if self.shape == PAIR_PERIOD:
            return keys.key_pair_period(c[0], c[1], c[2], (names[0], names[1]))
        if self.shape == PAIR_INTERVAL:
            return keys.key_pair_interval(c[0], c[1], c[2], c[3], as_of, (names[0], names[1]))
        return keys.key_label(c[0], self.type_word, c[1], names[0])

    def period(self, as_of: int) -> Column | None:
        """The period part of the key, for interval and period shapes."""
        c = [F.col(f"`{name}`") for name in self.columns]
        if self.shape == PAIR_INTERVAL:
            return keys.time_first_valid(c[2], c[3], as_of)
        if self.shape == PAIR_PERIOD:
            return keys.period_part(c[2])
        return None


@dataclass(frozen=True)
class DatasetSpec:
    """One dataset: its source table, row selection, key recipe and target."""

    name: str
    table: str
    recipe: KeyRecipe
    target: str | None = None
    where: str | None = None
    drop: tuple[str, ...] = (TABLENAME_COLUMN,)
    not_cells: tuple[str, ...] = DELIVERY_COLUMNS
    root: str | None = None
    order_by: tuple[str, ...] | None = None

    @property
    def target_table(self) -> str:
        return (self.target or self.name).lower()

    @property
    def is_interval(self) -> bool:
        return self.recipe.shape == PAIR_INTERVAL

    def check_schema(self, df: DataFrame) -> None:
        """Fail, naming the dataset and column, when a key column is missing (exact case)."""
        present = set(df.columns)
        for name in self.recipe.source_columns():
            if name not in present:
                raise SchemaError(f"dataset {self.name}: table {self.table} has no key column {name!r}")

    def cell_columns(self, columns: list[str], drop_tablename: bool = True) -> list[str]:
        """The columns stored as cells, in table order."""
        excluded = set(self.not_cells)
        if drop_tablename:
            excluded.update(d for d in self.drop if d in columns)
        return [c for c in columns if c not in excluded]


def _interval(name: str, table: str, id1: str, id2: str) -> DatasetSpec:
    return DatasetSpec(name, table, KeyRecipe(PAIR_INTERVAL, (id1, id2, "start_time", "end_time")))


def _monthly(relation: str) -> DatasetSpec:
    return DatasetSpec(f"relation_{relation}_month", "monthly_relation",
                       KeyRecipe(PAIR_PERIOD, ("sfzh1", "sfzh2", PARTITION_COLUMN)),
                       where=f"relation = '{relation}'")


def _labels(table: str, type_word: str) -> DatasetSpec:
    return DatasetSpec(table, table, KeyRecipe(LABEL, ("nodenum", "date"), type_word), target="nodes_tags")


# The standard deployment: dataset name -> spec.
STANDARD_DATASETS: dict[str, DatasetSpec] = {
    s.name: s
    for s in (
        _interval("edge_groupcall_detail", "call_record", "start_phone", "end_phone"),
        _interval("edge_groupmsg_detail", "message_record", "start_phone", "end_phone"),
        _interval("edge_person_stay_hotel_detail", "hotel_stay", "sfzh", "lgdm"),
        _interval("edge_person_surfing_internetbar_detail", "netbar_session", "sfzh", "siteid"),
        _interval("edge_same_hotel_house_detail", "cohotel_pair", "sfzh1", "sfzh2"),
        DatasetSpec("edge_person_train_detail", "train_pair", KeyRecipe(PAIR_PERIOD, ("sfzh1", "sfzh2", "fcrq"))),
        DatasetSpec("edge_person_airline_detail", "flight_pair", KeyRecipe(PAIR_PERIOD, ("sfzh1", "sfzh2", "hbrq"))),
        _monthly("withtrain"),
        _monthly("withair"),
        _monthly("withinter"),
        DatasetSpec("vertex_person_photo", "person_photo", KeyRecipe(SINGLE, ("zjhm",))),
        _labels("person_labels", "person"),
        _labels("phone_labels", "phone"),
        _labels("imei_labels", "imei"),
    )
}

# Datasets whose table comes in a delivery of its own rather than with the standard tables:
# pairs of persons surfing at the same internet bar at the same time (``cosurf_pair``).
# They load like any other dataset once that table exists under the root.
DERIVED_DATASETS: dict[str, DatasetSpec] = {
    s.name: s for s in (_interval("edge_person_internetbar_detail", "cosurf_pair", "sfzh1", "sfzh2"),)
}

# The target of the combined label load.
LABEL_TARGET = "nodes_tags"

# The label datasets, in the order their sources are combined.
LABEL_DATASETS = ("person_labels", "phone_labels", "imei_labels")


def lookup(name: str, registry: dict[str, DatasetSpec] | None = None) -> DatasetSpec:
    """The spec of a dataset name; an unknown name fails."""
    reg = {**STANDARD_DATASETS, **DERIVED_DATASETS} if registry is None else registry
    try:
        return reg[name]
    except KeyError:
        raise UnknownDatasetError(f"unknown dataset {name!r}") from None


def datasets_of_table(table: str, registry: dict[str, DatasetSpec] | None = None) -> list[DatasetSpec]:
    """Every dataset that reads a table (a shared table feeds several)."""
    reg = STANDARD_DATASETS if registry is None else registry
    found = [s for s in reg.values() if s.table == table]
    if not found:
        raise UnknownDatasetError(f"no dataset reads table {table!r}")
    return found

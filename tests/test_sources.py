"""Partition scans over both layouts: one columnar dataset with a ``cp`` column, and ORC leaf folders ``cp=<cp>``
whose files lack ``cp``; loads from either layout reach the same state."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cellpress.datasets import lookup
from cellpress.plans import jobs
from cellpress.sources.tables import PartitionMissingError, TableSource, scan_dataset_partition
from cellpress.workspace import new_store

AS_OF = 1712030400


@pytest.fixture(scope="module")
def roots(spark, tmp_path_factory):
    """The hotel stays of the smallest tables in the column layout, and the same rows as ORC leaf folders."""
    column_root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    stays = TableSource(column_root).read(spark, "hotel_stay")
    cps = sorted(r[0] for r in stays.select("cp").distinct().collect())[:4]
    orc_root = str(tmp_path_factory.mktemp("orc"))
    for cp in cps:
        stays.where(F.col("cp") == cp).drop("cp").write.orc(f"{orc_root}/hotel_stay/cp={cp}")
    return column_root, orc_root, cps


def test_directory_layout_reads_cp_as_exact_text(spark, roots):
    column_root, orc_root, cps = roots
    orc = TableSource(orc_root, file_format="orc", layout="directory")
    assert orc.partitions(spark, "hotel_stay") == cps
    got = orc.read_partitions(spark, "hotel_stay", cps)
    assert dict(got.dtypes)["cp"] == "string"
    want = TableSource(column_root).read_partitions(spark, "hotel_stay", cps)
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_missing_partitions_are_told_apart(spark, roots):
    column_root, orc_root, cps = roots
    spec = lookup("edge_person_stay_hotel_detail")
    for source in (TableSource(column_root), TableSource(orc_root, file_format="orc", layout="directory")):
        with pytest.raises(PartitionMissingError):
            scan_dataset_partition(spark, source, spec, "1999010100")
        assert scan_dataset_partition(spark, source, spec, cps[0]).count() > 0


def test_loads_from_either_layout_agree(spark, roots):
    column_root, orc_root, cps = roots
    spec = lookup("edge_person_stay_hotel_detail")
    states = []
    for source in (TableSource(column_root), TableSource(orc_root, file_format="orc", layout="directory")):
        store = new_store(spark, "layout")
        jobs.load_dataset(spark, source, store, spec, AS_OF, cps)
        states.append(sorted(map(tuple, store.current_state(spec.target_table).collect())))
    assert states[0] == states[1] and states[0]

"""Helpers for inspecting query plans, including writes that are absent from a result's lineage."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame


def physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def find_unscalable_operators(dfs: list[DataFrame]) -> list[str]:
    """Find Python UDFs, Cartesian or nested-loop joins, and global windows in the physical plans."""
    pattern = r"Python|InPandas|InArrow|Cartesian|NestedLoop|Sort .*\n.*Exchange SinglePartition"
    return [
        operator for df in dfs for operator in re.findall(pattern, physical_plan(df))
    ]


@contextmanager
def written_frames() -> Iterator[list[DataFrame]]:
    """Capture every DataFrame written or checkpointed by any thread while the context is active."""
    captured_dfs = []

    def make_spy(original):
        def wrapper(self, *args, **kwargs):
            captured_dfs.append(self if isinstance(self, DataFrame) else self._df)
            return original(self, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as monkeypatch:
        for cls, method_name in (
            (DataFrameWriter, "save"),
            (DataFrameWriter, "parquet"),
            (ClassicDataFrame, "checkpoint"),
        ):
            monkeypatch.setattr(cls, method_name, make_spy(getattr(cls, method_name)))
        yield captured_dfs


def get_table_scans(dfs: list[DataFrame], table: str) -> list[tuple[set[str], str]]:
    """Return the files left after partition pruning and the data filters for each scan of a table."""
    scans = []
    for df in dfs:
        leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.getClass().getSimpleName() == "FileSourceScanExec":
                location = leaf.relation().location()
                files = set()
                partitions = location.listFiles(
                    leaf.partitionFilters(), leaf.dataFilters()
                )
                for partition in map(partitions.apply, range(partitions.size())):
                    partition_files = map(
                        partition.files().apply, range(partition.files().size())
                    )
                    files |= {file.getPath().toString() for file in partition_files}
                if table in location.rootPaths().toString():
                    scans.append((files, leaf.dataFilters().toString()))
    return scans

"""Options of database reads, recorded by a stand-in for Spark's reader."""

import pytest

from growthkit.sources import jdbc


class Reader:
    def __init__(self):
        self.read, self.options = self, {}

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self.options


BASE = {"format": "jdbc", "url": "jdbc:x", "fetchsize": "10000"}


def test_whole_tables_and_queries():
    assert jdbc.read_table(Reader(), "jdbc:x", "users", {"user": "reader"}) == BASE | {"dbtable": "users", "user": "reader"}
    assert jdbc.read_query(Reader(), "jdbc:x", "SELECT 1") == BASE | {"query": "SELECT 1"}


def test_parallel_reads():
    slices = {"partitionColumn": "id", "lowerBound": "0", "upperBound": "90", "numPartitions": "9"}
    got = jdbc.read_query(Reader(), "jdbc:x", "SELECT 1", partition_column="id", lower_bound=0, upper_bound=90, num_partitions=9)
    assert {k: str(v) for k, v in got.items()} == BASE | slices | {"dbtable": "(SELECT 1) query_result"}
    with pytest.raises(ValueError):
        jdbc.read_table(Reader(), "jdbc:x", "users", partition_column="id")

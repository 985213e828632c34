"""Changes laid over a table."""

import os
import tempfile

from recordweave.sources import changes


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_changes_replace_and_add_rows(spark):
    folder, schema = tempfile.mkdtemp(prefix="recordweave-changes-"), "id long, value string"
    table = spark.createDataFrame([(i, "old") for i in range(6)], schema)
    assert changes.with_changes(table, folder, "id") is table
    changes.save_changes(spark.createDataFrame([(2, "a"), (7, "a")], schema), folder, "first", "id")
    changes.save_changes(spark.createDataFrame([(2, "b"), (4, None)], schema), folder, "second", "id")
    changes.save_changes(spark.createDataFrame([], schema), folder, "empty", "id")
    expected = sorted([(0, "old"), (1, "old"), (2, "b"), (3, "old"), (4, None), (5, "old"), (7, "a")])
    assert rows(changes.with_changes(table, folder, "id")) == expected
    changes.merge_changes(spark, folder, "id")
    assert rows(changes.with_changes(table, folder, "id")) == expected
    # A set saved again replaces itself and is the newest.
    for _ in range(2):
        changes.save_changes(spark.createDataFrame([(9, "c")], schema), folder, "third", "id")
    assert rows(changes.with_changes(table, folder, "id")) == sorted([*expected, (9, "c")])
    assert len(os.listdir(os.path.join(folder, "sets"))) == 6

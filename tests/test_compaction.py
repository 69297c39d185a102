"""Registries with many runs and streams with many batches read few files and lose nothing."""

import json

from pyspark.sql import functions as F

from scorewright.operators import registry as rg
from scorewright.streaming import jobs
from scorewright.workspace import append, last_entry, log_length


def version(spark, name, request_id):
    values = {"model_name": f"'{name}'", "model_version": "'v1'", "request_id": str(request_id)}
    fields = [f.strip().split(" ", 1) for f in
              rg.LINEAGE_SCHEMA.replace("name:string,value:string", "name:string#value:string").split(",")]
    return spark.range(1).selectExpr(*[
        f"CAST({values.get(n, 'NULL')} AS {t.replace('#', ',')}) AS {n}" for n, t in fields])


def lineage_files(registry):
    return [f for f in registry.catalog().inputFiles() if "/run=" in f]


def test_log_length_is_found_without_a_listing(spark, scratch):
    for n in range(10):
        assert log_length(spark, scratch) == n
        assert append(spark, scratch, "" if n == 9 else f"entry {n}") == n
    assert last_entry(spark, scratch) == "entry 8"  # the writer of the last one was lost


def test_a_catalog_of_many_runs_reads_few_files(spark, scratch):
    registry = rg.Registry(spark, scratch, runs_per_snapshot=4)
    for n in range(11):
        registry.write_lineage(version(spark, f"m{n % 9}", n), f"r{n}")
        assert len({f.split("/run=")[1].split("/")[0] for f in lineage_files(registry)}) < 4
    got = {r.model_name: (r.request_id, r.run) for r in registry.catalog().collect()}
    assert got == {f"m{n}": (n, f"r{n}") for n in range(9)}  # the first run of a version stays
    assert registry.lookup("m0", "v1").first().run == "r0"


def test_an_entry_written_late_is_not_lost_to_a_snapshot(spark, scratch):
    """A run may hold a number in the log before its name is saved there."""
    registry = rg.Registry(spark, scratch, runs_per_snapshot=2)
    version(spark, "slow", 1).withColumn("run", F.lit("slow")).write.parquet(
        f"{registry.lineage_path}/run=slow")
    append(spark, registry.log, "")
    for n in range(3):
        registry.write_lineage(version(spark, f"m{n}", n), f"r{n}")
    assert json.loads(last_entry(spark, registry.compacted))["open"] == [0]
    local = registry.log.removeprefix("file:")
    with open(f"{local}/{0:012d}", "w") as entry:
        entry.write("slow")
    spark._jvm.java.io.File(f"{local}/.{0:012d}.crc").delete()  # of the empty entry
    assert {r.model_name for r in registry.catalog().collect()} == {"slow", "m0", "m1", "m2"}


def test_merged_batches_are_not_read_again(spark, scratch):
    def batch(number, *rows):
        jobs.write_batch_once(spark.createDataFrame(rows, "k string, n long"), scratch, number)

    def merged():
        return sorted((r.k, r.n, r.batch) for r in jobs.merge_batches(spark, scratch, ["k"]).collect())

    batch(0, ("a", 1), ("b", 1))
    batch(1, ("a", 5))
    assert merged() == [("a", 5, 1), ("b", 1, 0)]
    assert jobs.finished_batches(spark, scratch, 1) == {}
    first = last_entry(spark, f"{scratch}/_merged/log")
    assert merged() == [("a", 5, 1), ("b", 1, 0)]
    assert last_entry(spark, f"{scratch}/_merged/log") == first  # nothing new, nothing written
    batch(2, ("a", 4), ("c", 2))  # the latest counts, not the largest
    assert list(jobs.finished_batches(spark, scratch, json.loads(first)["upto"])) == [2]
    assert merged() == [("a", 4, 2), ("b", 1, 0), ("c", 2, 2)]

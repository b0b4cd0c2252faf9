"""Properties: registering is idempotent, micro-batch splits do not change what the watcher
registers for unambiguous files, and a flag never goes back to false."""

import datetime as dt
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from seqdock import plans
from seqdock.operators import discover_samples, mark_processed
from seqdock.schemas import FILE_SCHEMA, MANIFEST_TEXT_SCHEMA, OUTCOME_SCHEMA, REGISTRY_SCHEMA
from seqdock.sources import Store, list_read_files
from seqdock.streaming import register_batch

T0 = dt.datetime(2025, 3, 1)
SLOW = settings(
    max_examples=4,
    deadline=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)
NAMES = st.sampled_from(["a", "A", "b", "007", "NA", "x y", "é"])


def fresh_store(spark, root):
    store = Store(spark, str(root / f"store-{uuid.uuid4().hex[:8]}"))
    store.create_registry()
    return store


@SLOW
@given(
    registered=st.sets(NAMES, max_size=3),
    sheet=st.sets(NAMES, min_size=1, max_size=5),
)
def test_registering_twice_equals_once(spark, tmp_path_factory, registered, sheet):
    store = fresh_store(spark, tmp_path_factory.mktemp("idem"))
    if registered:
        store.append("samples", spark.createDataFrame(
            [(s, None, None, None, None, None, True, None) for s in sorted(registered)], REGISTRY_SCHEMA))
    lines = spark.createDataFrame(
        [(s, "paired-end", "100", "E", f"/in/{s}_R1.fq.gz", f"/in/{s}_R2.fq.gz", None) for s in sorted(sheet)],
        MANIFEST_TEXT_SCHEMA,
    )
    first = sorted(map(tuple, plans.register_samples(store, lines).collect()), key=repr)
    second = sorted(map(tuple, plans.register_samples(store, lines).collect()), key=repr)
    assert first == second
    assert sorted(r[0] for r in first) == sorted(registered | sheet)


@SLOW
@given(
    samples=st.lists(st.tuples(NAMES, st.booleans()), min_size=1, max_size=6, unique_by=lambda t: t[0]),
    data=st.data(),
)
def test_any_batch_split_registers_what_pairing_finds(spark, tmp_path_factory, samples, data):
    files = []
    for name, complete in samples:
        files.append((f"file:/in/run1/{name}_R1.fastq.gz", 5, T0))
        if complete:
            files.append((f"file:/in/run2/{name}_R2.fastq.gz", 5, T0 + dt.timedelta(hours=3)))
    n_batches = data.draw(st.integers(min_value=1, max_value=3))
    where = data.draw(st.lists(st.integers(0, n_batches - 1), min_size=len(files), max_size=len(files)))
    store = fresh_store(spark, tmp_path_factory.mktemp("split"))
    for b in range(n_batches):
        batch = [f for f, w in zip(files, where) if w == b]
        register_batch(store, spark.createDataFrame(batch, FILE_SCHEMA), b)
    got = sorted((r["sample"], r["r1"], r["r2"]) for r in store.samples().collect())
    expected = sorted(
        (r["sample"], r["r1"], r["r2"])
        for r in discover_samples(list_read_files(spark.createDataFrame(files, FILE_SCHEMA))).collect()
    )
    assert got == expected


@SLOW
@given(
    flags=st.lists(st.sampled_from([True, False, None]), min_size=1, max_size=6),
    successes=st.lists(st.tuples(st.integers(0, 7), st.booleans()), max_size=10),
)
def test_a_flag_never_goes_back(spark, flags, successes):
    registry = spark.createDataFrame(
        [(f"s{i}", None, None, None, None, None, f, None) for i, f in enumerate(flags)], REGISTRY_SCHEMA)
    outcomes = spark.createDataFrame(
        [("r", f"s{i}", ok, 0 if ok else 1, None if ok else "x", T0, T0) for i, ok in successes],
        OUTCOME_SCHEMA,
    )
    marked = {r["sample"]: r["processed"] for r in mark_processed(registry, outcomes).collect()}
    hit = {f"s{i}" for i, ok in successes if ok}
    assert len(marked) == len(flags)
    for i, f in enumerate(flags):
        name = f"s{i}"
        assert marked[name] is (True if name in hit else f)

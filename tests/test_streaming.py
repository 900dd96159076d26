"""Streams stopped and restarted over arriving files give the batch result."""

import datetime as dt

from langmood.plans import importer
from langmood.schemas import RAW_COMMENT_SCHEMA
from langmood.sources.store import scan_stored
from langmood.streaming import jobs
from langmood.streaming.sinks import VersionedResult
from langmood.vocabulary import Vocabulary

VOCAB = Vocabulary(lexicon={"love": 2, "hate": -2})
T0 = dt.datetime(2010, 1, 1, 12, 0, 0)


def _rows():
    # made-up arrivals: a repeat, a re-crawl with a later arrival and a late row
    day = dt.timedelta(days=1)
    return [
        [
            (1, "a.2010", "scala", "u", "1262347200", "1", "0", "I love Scala!", T0),
            (1, "a.2010", "scala", "u", "1262347200", "1", "0", "I love Scala!", T0),
            (2, "a.2010", "java", "v", "1262347200", "2", "0", "I hate Java.", T0 + dt.timedelta(hours=1)),
        ],
        [
            (2, "a.2010", "java", "v", "1262347200", "9", "0", "Java again. Java.", T0 + 2 * day),
            (3, "a.2010", "rust", "w", "1262347200", "3", "0", "Rust.", T0 + 5 * day),
            (4, "a.2011", "go", "x", "1262347200", "4", "1", "Go go.", T0 + dt.timedelta(hours=2)),
        ],
    ]


def _write(spark, folder, i, rows):
    spark.createDataFrame(rows, RAW_COMMENT_SCHEMA).coalesce(1).write.parquet(f"{folder}/part{i}")


def test_first_arrivals_and_import_survive_restart(spark, workdir):
    src = f"{workdir}/in"
    batches = _rows()
    _write(spark, src, 0, batches[0])
    stream_src = f"{src}/*"
    first_out, first_ck = f"{workdir}/first", f"{workdir}/ck_first"
    store, store_ck = f"{workdir}/store", f"{workdir}/ck_import"

    def run_once():
        s = jobs.read_stream_parquet(spark, stream_src, RAW_COMMENT_SCHEMA)
        jobs.run_to_completion(jobs.start_first_arrivals(s, first_out, first_ck))
        s = jobs.read_stream_parquet(spark, stream_src, RAW_COMMENT_SCHEMA)
        jobs.run_to_completion(jobs.start_continuous_import(s, VOCAB, store, store_ck))

    run_once()
    _write(spark, src, 1, batches[1])
    run_once()
    run_once()  # nothing new: must not repeat anything

    first = spark.read.schema(RAW_COMMENT_SCHEMA).parquet(f"{first_out}/*")
    assert sorted((r.comment_id, r.score) for r in first.collect()) == [(1, "1"), (2, "2"), (3, "3"), (4, "4")]

    everything = spark.createDataFrame(batches[0] + batches[1], RAW_COMMENT_SCHEMA)
    batch_root = f"{workdir}/batch_store"
    importer.import_tables(everything, VOCAB, batch_root)
    a = sorted(tuple(r) for r in scan_stored(spark, store).collect())
    b = sorted(tuple(r) for r in scan_stored(spark, batch_root).collect())
    # the repeat is stored twice, both versions of comment 2 are kept, and
    # comment 4 is dropped: "go" is not a listed community
    assert a == b and len(a) == 5


def test_daily_mentions_skip_repeats_and_late_rows(spark, workdir):
    src = f"{workdir}/in"
    for i, rows in enumerate(_rows()):
        _write(spark, src, i, rows)
    first_out = f"{workdir}/first"
    s = jobs.read_stream_parquet(spark, f"{src}/*", RAW_COMMENT_SCHEMA)
    jobs.run_to_completion(jobs.start_first_arrivals(s, first_out, f"{workdir}/ck1"))
    counted = jobs.counted_comments(jobs.read_stream_parquet(spark, f"{first_out}/*", RAW_COMMENT_SCHEMA), VOCAB)
    result = VersionedResult(f"{workdir}/daily", ["language", "day"])
    jobs.run_to_completion(jobs.start_merged(jobs.daily_mentions(counted), result, f"{workdir}/ck2"))
    got = sorted((r.language, str(r.day), r.mentions) for r in result.read(spark).collect())
    # comment 3 arrived five days after creation, comment 2 counts by its
    # first arrival, and comment 4 is not in a listed community
    assert got == [("java", "2010-01-01", 1), ("scala", "2010-01-01", 1)]


def test_future_dated_and_extreme_comments_drop_no_others(spark, workdir):
    day = dt.timedelta(days=1)
    row = lambda i, created, at: (i, "a.2010", "scala", "u", str(created), "1", "0", "I love Scala!", at)
    # made-up arrivals: one dated 2030, one at the end of 64 bits, then normal ones, one of them late
    first = [row(1, 1893456000, T0), row(2, 2**63 - 1, T0), row(3, -(2**63), T0)]
    later = [row(4, 1262347200, T0 + day), row(5, 1262347200, T0 + 9 * day)]
    older = [row(6, 1261000000, T0 - 2 * day)]
    src = f"{workdir}/in"
    daily, late = VersionedResult(f"{workdir}/daily", ["language", "day"]), f"{workdir}/late"
    for i, rows in enumerate((first, later, older)):
        _write(spark, src, i, rows)
        stream = lambda path: jobs.read_stream_parquet(spark, path, RAW_COMMENT_SCHEMA)
        jobs.run_to_completion(jobs.start_first_arrivals(stream(f"{src}/*"), f"{workdir}/first", f"{workdir}/ck1"))
        counted = jobs.counted_comments(stream(f"{workdir}/first/*"), VOCAB)
        jobs.run_to_completion(jobs.start_merged(jobs.daily_mentions(counted), daily, f"{workdir}/ck2"))
        jobs.run_to_completion(jobs.start_late_comments(stream(f"{src}/*"), late, f"{workdir}/ck3"))
    assert sorted((str(r.day), r.mentions) for r in daily.read(spark).collect()) == [("2010-01-01", 1), ("2030-01-01", 1)]
    assert sorted(r.comment_id for r in spark.read.parquet(late).collect()) == [3, 5, 6]

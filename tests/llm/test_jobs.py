"""End-to-end tests of the corpus CLI jobs, from Parquet input to JSON reports."""

import json
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq

from gaugeway import cli
from gaugeway.llm.jobs import JOBS
from gaugeway.llm.token_files import read_manifest
from gaugeway.plans.concurrency import run_concurrently
from tests.llm.corpus import generate_text, write_corpus

TEXTS = [generate_text(n, 20) + " grubnik" * (n % 4 == 1) for n in range(80)]
ROWS = [(n, text, "north", "web") for n, text in enumerate([*TEXTS, TEXTS[0]])]


def test_all_jobs_run_and_report_metrics(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, ROWS, {n: int("grubnik" in text) for n, text, *_ in ROWS}
    )
    docs_path, labels_path, vectors_path = (
        f"{data_dir}/{name}.parquet" for name in ("documents", "labels", "v")
    )
    pq.write_table(
        pa.table({"vec_id": [1, 2, 3], "embedding": [[0.5], [1.0], [-1.0]]}),
        vectors_path,
    )
    model_path = f"{data_dir}/toxicity.json"
    cli.main(
        ["train-toxicity", docs_path, labels_path, model_path, "--iterations", "1"],
        JOBS,
    )
    commands = {
        "fingerprint": ([docs_path], ["--size", "2000"]),
        "shard": ([docs_path], ["1"]),
        "mix-sources": ([docs_path], ["--budget", "100"]),
        "score-likelihood": ([docs_path], ["--iterations", "0"]),
        "score-toxicity": ([docs_path, model_path], []),
        "identify-languages": ([docs_path, docs_path], []),
        "find-near-duplicates": ([docs_path], ["--similarity", "0.9"]),
        "search-embeddings": ([vectors_path, vectors_path], ["--k", "1"]),
        "encode": ([docs_path], []),
        "write-token-files": ([docs_path], ["49407", "--sequence-length", "64"]),
    }
    assert {*commands, "train-toxicity"} == JOBS.keys()
    argvs = [
        [job, *inputs, f"{data_dir}/{job}", *extra_args]
        for job, (inputs, extra_args) in commands.items()
    ]
    run_concurrently(spark, [partial(cli.main, argv, JOBS) for argv in argvs])

    metrics = {}
    for report_path in tmp_path.glob("*/report.json"):
        metrics |= json.loads(report_path.read_text())
    manifest = read_manifest(spark, f"{data_dir}/write-token-files").collect()
    assert metrics.pop("score_per_token") < 0
    assert metrics == {
        "distinct_shingles": 80 * 16 + 20,
        "shard_bytes": {"0": sum(len(row[1]) + 1 for row in ROWS)},
        "exponent": 1,
        "toxic": 20,
        "documents": {"north": 81},
        "copies": 1,
        "matches": 3,
        "tokens": sum(entry.tokens - entry.documents for entry in manifest),
    }

"""Test that task code is pickled by value, so executors do not need the package installed."""

import subprocess
import sys

from pyspark import cloudpickle

from starsift.llm import (
    conversations,
    kneser_ney,
    languages,
    lattice,
    neighbours,
    packing,
    quality,
    sharding,
    shingles,
    simhash,
    spelling,
    workers,
)

LOAD_WITHOUT_PACKAGE = (
    "import pickle, sys; sys.modules['starsift'] = None; pickle.load(sys.stdin.buffer)"
)


def test_task_code_unpickles_without_package_installed():
    task_code = [
        conversations._insert_and_locate,
        kneser_ney._score_block,
        languages._identify_block,
        lattice.PieceModel,
        neighbours._search_shard,
        packing._encode_batches,
        quality._count_block,
        sharding._pack_groups,
        shingles._rank_shared_shingles,
        simhash._find_links,
        spelling._scan_lists,
        workers.per_worker,
    ]
    command = [sys.executable, "-c", LOAD_WITHOUT_PACKAGE]
    subprocess.run(command, input=cloudpickle.dumps(task_code), check=True)

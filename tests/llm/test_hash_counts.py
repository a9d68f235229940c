import os

import numpy as np

from venuelens.llm import language_model
from venuelens.llm.hash_counts import PACKED, CountReader, Shard, pack_counts, save_counts
from venuelens.sources.sinks import work_dir


def _bytes(files):
    return sum(os.path.getsize(uri.removeprefix("file:")) for _, uri, _ in files.shards)


def test_count_files_are_small_and_exact(spark):
    ids = np.random.default_rng(3).integers(0, 1 << 20, (2, 200_000))
    joined = language_model._join(*ids, 20)
    assert all((a == b).all() for a, b in zip(language_model._parts(joined, 20), ids))
    for keys, key_bits, most in ((joined, 40, 6), (joined | np.uint64(1), 64, 9), (np.repeat(joined[:7], 300), 40, 99)):
        pack = lambda batches: pack_counts([keys for b in batches if b.num_rows], 3)
        files = save_counts(spark.range(1, numPartitions=1).mapInArrow(pack, PACKED), 3, work_dir(spark, "test"), "keys", key_bits)
        want, times = np.unique(keys, return_counts=True)
        rank, count = CountReader(files).find(want)
        assert (rank == np.arange(len(want))).all() and (count == times).all()
        shards = [Shard(uri, shard, n, 3, key_bits) for shard, uri, n in files.shards]
        assert (np.concatenate([x.keys() for x in shards]) == want).all() and (np.concatenate([x.counts() for x in shards]) == times).all()
        absent = np.setdiff1d(want ^ np.uint64(1 << 24), want)
        assert (CountReader(files).find(absent)[0] == -1).all()
        assert _bytes(files) < most * len(want)

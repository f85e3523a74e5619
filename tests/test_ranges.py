import random

from streamland.operators.ranges import count_in_ranges


def test_count_in_ranges_matches_brute_force(spark):
    rng = random.Random(7)
    # Made-up offsets with gaps and a dense stretch, in two partitions.
    offsets = {0: sorted(rng.sample(range(0, 5000), 1500)), 1: list(range(100, 700)) + [4095, 4096, 4097]}
    pts = spark.createDataFrame([(p, o) for p, os_ in offsets.items() for o in os_], "partition int, offset long")
    ranges = []
    for i in range(300):
        p = rng.choice([0, 1])
        a = rng.randrange(0, 5200)
        b = a + rng.choice([0, 1, 3, 7, 8, 9, 63, 64, 65, 200, 511, 512, 513, 4000])
        ranges.append((i, p, a, b))
    ranges += [(1000, 0, 50, 10), (1001, 1, 4096, 4097), (1002, 1, 64, 128), (1003, 1, 0, 10 ** 12)]
    rdf = spark.createDataFrame(ranges, "rid int, partition int, start_offset long, end_offset long")
    got = {r.rid: r.messages for r in count_in_ranges(pts, rdf, ["partition"], ["rid", "partition"],
                                                       base=8, levels=3).collect()}
    want = {rid: sum(1 for o in offsets[p] if a <= o < b) for rid, p, a, b in ranges}
    assert got == want

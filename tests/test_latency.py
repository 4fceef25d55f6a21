import pyarrow.parquet as pq

from castfold.plans import queries


def test_latency_percentiles_within_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r.status: r for r in queries.lookup_latency_report(spark, folder).collect()}
    table = pq.read_table(f"{folder}/lookup_responses.parquet").to_pandas()
    for status, group in table.groupby("status", dropna=False):
        key = None if status != status else int(status)
        row = got[key]
        assert row.requests == len(group)
        times = sorted(group["elapsed_ms"].dropna().tolist())
        assert row.timed == len(times)
        if not times:
            assert row.p50_ms is None
            continue
        for q, value in ((0.5, row.p50_ms), (0.95, row.p95_ms)):
            below = sum(1 for t in times if t < value)
            at_most = sum(1 for t in times if t <= value)
            target = q * len(times)
            assert below - 1 <= target <= at_most + 1
        assert row.max_ms == times[-1]

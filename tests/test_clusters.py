"""Store clusters against their definition."""

import duckdb
import numpy as np
import pytest

from monthcast.operators.clusters import store_clusters, yearly_profiles
from monthcast.plans import explore_jobs
from monthcast.sources.panel import PANEL_SQL
from tests.helpers import series

SHARES = """
SELECT agency, month(d) AS m, sum(CASE WHEN y >= 0 THEN y END) AS v FROM panel GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stores_are_nearest_to_their_own_cluster(spark, data_root, folder):
    db = duckdb.connect()
    db.execute(f"CREATE VIEW monthly_volume AS FROM '{data_root}/{folder}/monthly_volume.parquet'")
    wide = db.execute(PANEL_SQL + SHARES).df().pivot(index="agency", columns="m", values="v").fillna(0.0)
    wide = wide[wide.sum(axis=1) > 0]
    profiles = wide.div(wide.sum(axis=1), axis=0)
    rows = explore_jobs.store_clusters(spark, f"{data_root}/{folder}").toPandas().set_index("agency")
    assert rows.index.is_unique and set(rows.index) == set(profiles.index)
    cluster = rows["cluster"].reindex(profiles.index)
    assert cluster.nunique() == min(5, len(profiles.round(9).drop_duplicates()))
    means = profiles.groupby(cluster).mean()
    away = np.linalg.norm(profiles.to_numpy()[:, None] - means.to_numpy()[None], axis=2)
    own = away[np.arange(len(profiles)), means.index.get_indexer(cluster)]
    assert np.allclose(own, rows["distance"].reindex(profiles.index), atol=1e-9)
    assert (own <= away.min(axis=1) + 1e-6).mean() >= 0.99


def test_equal_profiles_share_a_cluster(spark):
    summer, winter = [0, 0, 0, 0, 0, 5, 9, 5, 0, 0, 0, 0], [9, 5, 0, 0, 0, 0, 0, 0, 0, 0, 0, 5]
    panel = series(spark, summer, agency="A").union(series(spark, [2 * v for v in summer], agency="B"))
    panel = panel.union(series(spark, winter, agency="C")).union(series(spark, [0, None, 0], agency="idle"))
    found = {r.agency: r for r in store_clusters(yearly_profiles(panel)).collect()}
    assert set(found) == {"A", "B", "C"}
    assert found["A"].cluster == found["B"].cluster != found["C"].cluster
    assert all(r.distance < 1e-9 for r in found.values())
    assert store_clusters(yearly_profiles(panel.where("agency = 'idle'"))).count() == 0

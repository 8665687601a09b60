import pytest

from lodestat.plans import mirror
from tests.compare import assert_same_bag, duck

SQL_CASES = [
    (mirror.run_probe_versions, mirror.PROBE_VERSIONS_SQL, "probe_versions"),
    (mirror.run_stored_inventory, mirror.STORED_INVENTORY_SQL, "stored_inventory"),
    (mirror.run_shared_keys, mirror.SHARED_KEYS_SQL, "shared_keys"),
    (mirror.run_mirror_audit, mirror.MIRROR_AUDIT_SQL, "mirror_audit"),
]


@pytest.mark.parametrize("job,sql,name", SQL_CASES, ids=[c[2] for c in SQL_CASES])
def test_matches_sql(spark, table_dir, job, sql, name):
    assert_same_bag(job(spark, table_dir), duck(table_dir, sql))

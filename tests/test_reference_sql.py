"""Every job that has reference SQL beside it returns what the SQL returns.

Jobs are paired with their SQL by name (``x_job`` with ``X_SQL``) and run
on the smallest tables and on the copy with NULLs and repeated keys.
"""

import shutil

import pytest

from indemnity.plans import (
    basic,
    cascade_sql,
    customers,
    flagship,
    healing,
    loading,
    maintenance,
    outlook,
    portfolio,
    profitability,
    quality_reports,
    reporting,
    segments,
    sharing,
    star,
    validation,
    warehouse,
)
from indemnity.sources.tables import RAW_TABLES
from indemnity.streaming import cash_flow, intake
from tests.compare import assert_same

# Jobs whose SQL sits in the same module.
MODULES = (loading, validation, healing, reporting, basic, maintenance, profitability, customers, outlook, cash_flow, portfolio, segments, sharing, star, intake)
# Jobs over the heal cascade and operations, whose SQL restates the cascade in one place.
CASCADE_JOBS = (warehouse, quality_reports, maintenance, flagship)


def _pairs():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_job") and hasattr(mod, name[:-4].upper() + "_SQL"):
                for which in ("sf0.001", "odd"):
                    sql = getattr(mod, name[:-4].upper() + "_SQL")
                    out.append(pytest.param(getattr(mod, name), sql, which, id=f"{name[:-4]}-{which}"))
    # Each of these runs the whole heal cascade: the copy with odd rows covers them.
    for mod in CASCADE_JOBS:
        for name in dir(mod):
            if name.endswith("_job") and hasattr(cascade_sql, name[:-4].upper() + "_SQL"):
                sql = getattr(cascade_sql, name[:-4].upper() + "_SQL")
                out.append(pytest.param(getattr(mod, name), sql, "odd", id=f"{name[:-4]}-odd"))
    return out


PAIRS = _pairs()


def test_pairs_found():
    assert len({p.id.rsplit("-", 1)[0] for p in PAIRS}) >= 75


# Jobs over every file of a folder; their SQL names the ten extracts.
WHOLE_FOLDER = (maintenance.ingest_directory_job, maintenance.ingest_tolerant_job, maintenance.profile_tables_job)


@pytest.mark.parametrize("job, sql, which", PAIRS)
def test_job_matches_reference_sql(spark, data_root, tmp_path, job, sql, which):
    folder = f"{data_root}/{which}"
    if job in WHOLE_FOLDER:
        for table in RAW_TABLES:
            shutil.copyfile(f"{folder}/{table}.parquet", tmp_path / f"{table}.parquet")
        folder = str(tmp_path)
    assert_same(job(spark, folder), folder, sql)

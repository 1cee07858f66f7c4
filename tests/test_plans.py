import re

import pytest

from lavoura.plans import aggregates as A
from lavoura.plans import audit as AU
from lavoura.plans import ingest as I
from lavoura.plans import listings as LS
from lavoura.plans import reports as R
from lavoura.plans.lake import Landing

JOBS = [
    I.ingest_climate_risk_job, I.ingest_monthly_prices_job, I.ingest_cultivars_job, I.ingest_seed_fields_job,
    I.ingest_weather_job, I.ingest_municipal_production_job, A.modal_risk_job, A.top_pests_job,
    A.distinct_brands_job, R.economic_viability_job, R.municipal_profile_job, R.input_dossier_job,
    R.estimate_audit_job, LS.list_pesticides_job, AU.validate_contract_job,
]


def physical_plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plans_stay_in_the_jvm_and_partition_windows(spark, sf001, job):
    plan = physical_plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # a window without partition columns would pull a whole fact into one task
    assert not re.search(r"Window \[.*\], \[\], \[", plan)


def test_line_reads_are_pruned(spark, sf001):
    df = I.ingest_ndvi(Landing.of(spark, sf001))
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", df._jdf.queryExecution().explainString(mode))
    ndvi_scans = [s for s in scans if "ndvi_max_safra" in s]
    # the line copy removal reads only the columns the job uses
    assert ndvi_scans and all("landed_at" not in s for s in ndvi_scans)

"""Values that are easy to get slightly wrong."""

from decimal import Decimal

from pyspark.sql import functions as F

from stagecraft.operators.components import connected_components
from stagecraft.operators.nested import _walk
from stagecraft.plans.contacts import accepted_rows
from stagecraft.plans.milk import electricity
from stagecraft.sources.files import quoted_field_count, quoted_fields
from tests.conftest import write_files


def test_energy_is_rounded_once(spark):
    # 2 minutes are 0.033333 hours; times 0.15 is 0.00499995
    row = spark.range(1).select(electricity(F.lit(2), F.lit("0.15"))).first()
    assert row[0] == Decimal("0.00")


def test_quote_inside_an_unquoted_field(spark):
    df = spark.createDataFrame([('1,a "b,c" d,x,y,z,w',), ('1,"b,c",x',)], "line string")
    assert [r[0] for r in df.select(quoted_field_count(F.col("line"))).collect()] == [7, 3]
    assert df.select(quoted_fields(F.col("line"), 7)["f2"]).first()[0] == 'a "b'


def test_contact_id_beyond_the_target_type_skips_its_file(spark, tmp_path):
    head = "id,first_name,last_name,email,gender,ip_address"
    root = write_files(tmp_path, {  # made-up contacts
        "contacts/a/contact_batch_B-1.csv": [head, "9" * 39 + ",A,B,a@x.org,F,1.1.1.1"],
        "contacts/a/contact_batch_B-2.csv": [head, "7,C,D,c@x.org,M,1.1.1.2"]})
    assert [int(r.id) for r in accepted_rows(spark, root, "*.csv").collect()] == [7]


def test_walk_has_no_depth_limit():
    deep = "leaf"
    for _ in range(5000):
        deep = [deep]
    assert [x[1] for x in _walk(deep)] == [5000]


def test_long_chain_is_one_component(spark):
    n = 300
    edges = spark.range(n - 1).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    got = connected_components(spark.range(n).select(F.col("id").alias("node")), edges)
    assert got.agg(F.countDistinct("component"), F.max("component")).first()[:] == (1, 0)

"""Role-file discovery, parsing by header name and column standardizing."""

import pytest
from pyspark.sql import functions as F

from fewlabel.schema import CLASS, FEATURE, FIELD, OMIT, PIXEL, ColumnMapError
from fewlabel.sources import role_files as R

FEATS = ["x2gr_sin_t1", "x3rd_sin_t1", "gcvi_cos_t2"]
ROLES = {"details_id": FIELD, "value": CLASS, "category": OMIT, "details_name": OMIT, **{f: FEATURE for f in FEATS}}


@pytest.fixture(scope="module")
def listing(spark):
    # Made-up folder listing: role files, near misses and markers.
    names = [
        (1, "usa_Kansas_sparse_feature3_iter1_unit.csv"),
        (2, "usa_Kansas_test_feature3_iter1_unit.csv"),
        (3, "usa_Kansas_train_feature3_iter1_unit.csv"),
        (4, "usa_Nebraska_train_feature3_iter1_unit.csv"),
        (5, "usa_Kansas_sparse_feature3_iter10_unit.csv"),
        (6, "usa_Kansas_train_feature3_iter1_unit.csv.bak"),
        (7, "_SUCCESS"),
        (8, ".hidden.csv"),
        (9, "USA_KANSAS_POPULATION_FEATURE3_ITER1_UNIT.CSV"),
    ]
    return spark.createDataFrame([(i, "exp", n) for i, n in names], "file_id long, folder string, file_name string")


@pytest.fixture(scope="module")
def lines(spark):
    # Made-up CSV lines; file 3 lists its columns in another order and
    # file 4 has a quoted category with a comma and an NA feature.
    h1 = "x2gr_sin_t1,x3rd_sin_t1,gcvi_cos_t2,details_id,value,category,details_name"
    h2 = "details_id,gcvi_cos_t2,value,x3rd_sin_t1,category,x2gr_sin_t1,details_name"
    rows = []
    for fid in (1, 2, 9):
        rows += [(fid, 0, h1), (fid, 1, f"0.1,0.2,0.3,{fid}00,5,Soybeans,Kansas")]
    rows += [(3, 0, h2), (3, 1, "300,3.3,1,2.2,Corn,1.1,Kansas"), (3, 2, "301,,36,NA,Alfalfa,1.5,Kansas")]
    rows += [(4, 0, h1), (4, 1, '0.5,NA,0.7,400,1,"Corn, grain",Nebraska')]
    return spark.createDataFrame([(i, f, n, t) for i, (f, n, t) in enumerate(rows)], "line_id long, file_id long, line_no int, text string")


def test_discover_matches_all_patterns(spark, listing):
    got = R.discover_files(listing, ["kansas", "feature3", "iter1"])
    assert sorted(r["file_id"] for r in got.files.collect()) == [1, 2, 3, 9]
    assert [r["file_id"] for r in got.not_csv.collect()] == [6]


def test_union_aligns_by_header(spark, listing, lines):
    cols = [("details_id", "bigint"), ("value", "bigint"), ("category", "string")] + [(f, "double") for f in FEATS]
    rows = {(r["file_id"], r["line_no"]): r for r in R.union_files(listing, lines, cols).collect()}
    r = rows[(3, 1)]
    assert (r["details_id"], r["value"], r["x2gr_sin_t1"], r["x3rd_sin_t1"], r["gcvi_cos_t2"]) == (300, 1, 1.1, 2.2, 3.3)
    r = rows[(3, 2)]
    assert r["gcvi_cos_t2"] is None and r["x3rd_sin_t1"] is None
    assert rows[(4, 1)]["category"] == "Corn, grain" and rows[(4, 1)]["x3rd_sin_t1"] is None


def test_load_role_files(spark, listing, lines):
    t = R.load_role_files(listing, lines, ROLES, target="Kansas", iteration=1, num_features=3)
    assert t.feature_names == {"x2gr_sin_t1": "Feature0", "x3rd_sin_t1": "Feature1", "gcvi_cos_t2": "Feature2"}
    rows = {(r["role"], r["file_id"], r["line_no"]): r for r in t.rows.collect()}
    assert {k[0] for k in rows} == {"training", "testing", "population", "pooled"}
    r = rows[("pooled", 3, 1)]
    assert (r["FieldID"], r["PixelID"], r["Class"], r["Feature0"], r["Feature1"], r["Feature2"]) == (300, 300, 1, 1.1, 2.2, 3.3)
    assert ("pooled", 4, 1) in rows


def test_missing_required_role_is_an_error(spark, listing, lines):
    with pytest.raises(FileNotFoundError):
        R.load_role_files(listing, lines, ROLES, target="Iowa", iteration=1, num_features=3)


def test_named_files_replace_discovered_ones(spark, listing, lines):
    named = {"pooled": ["usa_Nebraska_train_feature3_iter1_unit.csv", "usa_Kansas_sparse_feature3_iter1_unit.csv"]}
    args = dict(target="Kansas", iteration=1, num_features=3)
    rows = R.load_role_files(listing, lines, ROLES, **args, named=named).rows
    assert {(r["role"], r["file_id"]) for r in rows.collect()} == {
        ("training", 1), ("pooled", 1), ("testing", 2), ("population", 9), ("pooled", 4)}
    with pytest.raises(FileNotFoundError, match="missing.csv"):
        R.load_role_files(listing, lines, ROLES, **args, named={"training": ["missing.csv"]})


def test_a_domain_does_not_match_inside_another_word(spark):
    # Made-up file names.
    names = ["usa_Arkansas_test.csv", "USA_KANSAS_test.csv", "usa_NorthDakota_test.csv", "usa_north_dakota_2.csv"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    match = lambda d: [r["n"] for r in df.where(R.names_domain(F.col("n"), d)).collect()]
    assert match("Kansas") == names[1:2] and match("North Dakota") == names[2:]


def test_lines_keep_all_their_fields(spark):
    # Made-up lines: 70 columns, and quotes around commas and quotes.
    wide = ",".join(str(i) for i in range(70))
    texts = [wide, 'a,"b, ""c""",', ',,"",NA', '"x"y,"open', ""]
    df = spark.createDataFrame([(1, i, t) for i, t in enumerate(texts)], "file_id long, line_no int, text string")
    got = [r["fields"] for r in R.parse_lines(df).orderBy("line_no").collect()]
    assert got == [wide.split(","), ["a", 'b, "c"', None], [None] * 4, ['"x"y', '"open'], [None]]


def test_standardize_requires_one_field_and_class(spark):
    df = spark.createDataFrame([(1, 2, 0.5, "x")], "details_id long, value long, x2gr_sin_t1 double, junk string")
    out = R.derive_pixel_id(R.standardize(df, {"details_id": FIELD, "value": CLASS, "x2gr_sin_t1": FEATURE}))
    assert out.columns == ["FieldID", "Class", "x2gr_sin_t1", "junk", "PixelID"]
    with pytest.raises(ColumnMapError):
        R.standardize(df, {"details_id": FIELD})
    with pytest.raises(ColumnMapError):
        R.standardize(df, {"details_id": FIELD, "value": CLASS, "junk": PIXEL, "x2gr_sin_t1": PIXEL})
    renamed = R.standardize(df, {"details_id": FIELD, "value": CLASS, "junk": PIXEL})
    assert "PixelID" in renamed.columns and R.derive_pixel_id(renamed).columns.count("PixelID") == 1

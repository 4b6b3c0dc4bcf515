from dataclasses import replace

from pyspark.sql import functions as F

from quadframes.functions.literals import decode
from quadframes.jobs import quality, records
from quadframes.operators.mapping import (
    Property,
    TableMapping,
    choose_labels,
    get_latest_records,
    quads_to_table,
    table_to_quads,
)
from quadframes.operators.updates import replace_values
from quadframes.sources.tables import read_table
from quadframes.vocabulary import RDF_LANG_STRING, XSD_INT, XSD_STRING
from tests.support import (
    collect_multiset,
    collect_column,
    make_df,
    quad,
    quads,
    rows,
    write_tables,
)


def test_table_to_quads_round_trip():
    df = make_df(
        "id bigint, name string, age smallint, score double",
        [(-1, " a\n", 5, 1e-7), (2, "", None, None), (2, "", None, None)],
    )
    fields = df.schema[1:]
    mapping = TableMapping(
        "id", "x:", {field.name: f"x:{field.name}" for field in fields}
    )

    def build_property(field):
        return Property(
            f"x:{field.name}", lambda value: F.max(decode(value, field.dataType))
        )

    properties = {field.name: build_property(field) for field in fields}
    round_trip_df = quads_to_table(
        table_to_quads(df, mapping), F.col("p") == "x:name", properties
    )
    assert sorted(rows(round_trip_df)) == [
        ("x:-1", " a\n", 5, 1e-7),
        ("x:2", "", None, None),
    ]


def test_latest_record_is_selected_even_with_null_values():
    versions_df = make_df(
        "id int, at int, n int, name string",
        [(1, 9, 1, "old"), (1, 9, 2, None), (1, 8, 3, "late")],
    )
    assert rows(get_latest_records(versions_df, ["id"], ["at", "n"])) == [
        (1, 9, 2, None)
    ]


def test_replace_values_affects_only_given_subjects_predicates_and_graph():
    unaffected_quads = [
        quad("x:a", "x:p", "x:1", g="x:g"),
        quad("x:a", "x:q", "x:1"),
        quad("x:b", "x:p", "x:1"),
    ]
    new_quad = quad("x:a", "x:p", "x:2")
    subjects_df = make_df("s string", [("x:a",)])
    updated_df = replace_values(
        quads(*unaffected_quads, ("x:a", "x:p", "x:1")),
        subjects_df,
        ["x:p"],
        None,
        quads(new_quad),
    )
    assert collect_multiset(updated_df) == dict.fromkeys(
        [*unaffected_quads, new_quad], 1
    )


def test_records_to_statements_accepts_custom_mapping(spark, data, tmp_path):
    mapping = replace(
        records.PERSON_RECORD_MAPPING, predicates={"handle": "x:nick"}, graph="x:g"
    )
    records.records_to_statements(
        spark, str(data / "sf0.001"), str(tmp_path), mapping=mapping
    )
    stored_df = read_table(spark, {"quads": str(tmp_path)}, "quads")
    assert set(rows(stored_df.select("p", "dt", "lang", "g"))) == {
        ("x:nick", XSD_STRING, None, "x:g")
    }


def test_choose_labels_follows_language_fallback_order():
    fallback_order = ["de", "de-at", "en", "en-gb", None, "da"]
    labels = [
        quad(f"x:{best_rank}", "x:label", "text", RDF_LANG_STRING, lang)
        for best_rank in range(len(fallback_order))
        for lang in fallback_order[best_rank:]
    ]
    invalid_labels = [
        quad("x:5", "x:label", " \n", RDF_LANG_STRING, "de"),
        quad("x:5", "x:label", "x:iri"),
    ]
    selected_df = choose_labels(
        quads(*labels, *invalid_labels), "x:label", ["de", "en"]
    )
    assert collect_column(selected_df.orderBy("s"), "lang") == fallback_order


def test_validation_publishes_valid_statements_as_store(spark, tmp_path):
    valid_quad = quad("_:a b", "x:p", "<", XSD_STRING)
    invalid_quad = quad("a", "b", "1.0", XSD_INT)
    tables = write_tables(tmp_path, quads=[valid_quad, invalid_quad] * 2)
    violations_df = quality.validate_statements(spark, tables, f"{tmp_path}/out")
    assert sorted(collect_column(violations_df, "fault")) == [
        "ill_typed",
        "invalid_iri",
    ]
    assert rows(read_table(spark, {"quads": f"{tmp_path}/out"}, "quads")) == [
        valid_quad
    ]

"""Headers and seizure lists with known answers. The faulty texts are made up for the tests."""

import random

from signalframe.operators.headers import (
    REQUIRED_FIELDS,
    accepted_headers,
    header_problems,
    parse_headers,
)
from signalframe.operators.seizure_lists import (
    parse_seizure_lines,
    filter_patient_seizure_lists,
)
from signalframe.plans import catalog, catalog_sql
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    make_file_row,
    make_header,
    rows,
    run_sql,
    table,
    write_snapshot,
)


def parse_header_texts(spark, **texts):
    files = [
        make_file_row(f"inv/pat_7/adm_any/rec_name/{name}.head", text)
        for name, text in texts.items()
    ]
    return parse_headers(table(spark, "header_files", files))


def test_a_good_header_becomes_a_typed_row(spark):
    text = make_header(
        0.25, elec_names="['GA1', 'ECG']", rec_id=2**40, sample_bytes=None
    )
    text += "remark=a=b\nnum_samples = 9\r\n"
    assert accepted_headers(
        parse_header_texts(spark, a=text)
    ).toArrow().to_pylist() == [
        {
            "path": "inv/pat_7/adm_any/rec_name/a.head",
            "patient_id": 7,
            "start_ts": timestamp_at(0.25),
            "num_samples": 9,
            "sample_freq": 256,
            "conversion_factor": 0.25,
            "num_channels": 2,
            "elec_names": "GA1,ECG",
            "adm_id": 1,
            "rec_id": 2**40,
            "duration_in_sec": 2,
            "sample_bytes": 2,
            "data_file": "inv/pat_7/adm_any/rec_name/a.data",
        }
    ]


def test_each_faulty_field_is_reported(spark):
    headers = parse_header_texts(
        spark,
        a=make_header(num_channels="two"),
        b=make_header(num_samples="many", duration_in_sec="long"),
        c=make_header(num_channels=None, duration_in_sec=None),
        d=make_header(num_channels=3),
        e="",
    )
    assert accepted_headers(headers).count() == 0
    assert [(path[-6], *rest) for path, *rest in rows(header_problems(headers))] == [
        ("a", "num_channels", "mistyped", "two"),
        ("b", "duration_in_sec", "mistyped", "long"),
        ("b", "num_samples", "mistyped", "many"),
        ("c", "duration_in_sec", "missing", None),
        ("c", "num_channels", "missing", None),
        ("d", "elec_names", "too_few", "[GA1,ECG]"),
        *(("e", field, "missing", None) for field in sorted(REQUIRED_FIELDS)),
    ]


def test_seizure_lines_keep_their_numbers_and_repeats(spark):
    good = f"{timestamp_at(1.5)}\t{timestamp_at(9)}\t10\t20"
    lines = [
        "# a comment",
        "",
        good,
        good.replace("\t", " "),
        f"{timestamp_at(1)} {timestamp_at(2)} 3",
        good.replace("-03-", "-96-"),
    ]
    lists = table(
        spark,
        "seizure_lists",
        [make_file_row("inv/pat_7/seizure_list", "\r\n".join([*lines, good + "x"]))],
    )
    assert rows(
        parse_seizure_lines(filter_patient_seizure_lists(lists)),
        "line_no",
        "status",
        "onset_ts",
        "offset_sample",
    ) == [
        (3, "ok", timestamp_at(1.5), 20),
        (4, "ok", timestamp_at(1.5), 20),
        (5, "token_count", None, None),
        (6, "bad_time", None, None),
        (7, "bad_number", None, None),
    ]


def test_randomly_damaged_files_parse_as_the_sql_says(spark, tmp_path):
    draw = random.Random(0)
    noise = [
        *" \t\r\n=,'[]#+-.:e019\0\x0b\x85\xa0\u2028٣\\$",
        "",
        "",
        " , ",
        "\nrec_id=",
        "\nelec_names=",
    ]

    def damaged(text: str) -> str:
        for _ in range(draw.randint(1, 3)):
            place = draw.randrange(len(text))
            text = (
                text[:place] + draw.choice(noise) + text[place + draw.randint(0, 1) :]
            )
        return text

    sound_header = make_header(0.5, elec_names="[ 'A', B\t,'' ,C]")
    sound_line = f"{timestamp_at(0.5)} {timestamp_at(3700)}\t12 34"
    tables = {
        "header_files": [
            make_file_row(f"inv/pat_1/adm_1/rec_1/{i}.head", damaged(sound_header))
            for i in range(3000)
        ],
        "seizure_lists": [
            make_file_row(
                "inv/pat_1/seizure_list",
                "\n".join(damaged(sound_line) for _ in range(3000)),
            )
        ],
    }
    folder = write_snapshot(tmp_path, tables)
    for plan in (
        catalog.read_headers,
        catalog.validate_headers,
        catalog.read_seizure_lists,
    ):
        assert_rows_equal(
            plan(spark, folder).toArrow(),
            run_sql(folder, getattr(catalog_sql, plan.__name__.upper())),
        )

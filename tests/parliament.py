"""Small parliamentary test datasets. All names and texts are synthetic, and malformed values are intentional."""

import csv
import io
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rostrum.schema import SPEECH_COLUMNS, TABLE_SCHEMAS
from rostrum.sources.csv_export import HEADER

PARTIES = ["red", "blue", "green", "Ωmega"]
THEMES = [[f"{theme}{i}" for i in range(12)] for theme in ("tax", "farm", "ναυ", "мир")]
EDGE_CASE_DATES = [
    None,
    "",
    "2010",
    "2010-05-10",
    "10/05/10",
    "10/05/",
    "10/05/????",
    "1/1/ 2010",
    "1/1/٢٠١٠",
]
EDGE_CASE_DATES += [
    "31/02/2010",
    "10/05/2010 09:30",
    " 1/5/2008 ",
    "//2007",
    "1/2/20091",
    "1/1/0099",
    "a\n/b/2009/c",
]
EDGE_CASE_PROCESSED_TEXTS = [
    None,
    "",
    "   ",
    "TAX0  Tax1 tax0 ",
    "tax0\ttax1 farm0\nfarm1 tax2\u00a0tax3",
    "cafe\u0301 café ΝΑΥ1",
]
EDGE_CASE_PROCESSED_TEXTS += [
    "one",
    "one two",
    "echo echo echo echo echo",
    "😀 ～ 😀 ～ tax0",
    'a,b "c" d\\ \\" e',
]
EDGE_CASE_RAW_TEXTS = [
    None,
    "",
    " \n\t",
    "It rose 3.5 per cent... Really?! (Yes.) No.\nNext line\nhere",
    "...",
    "a.b ,c, (d)",
]
EDGE_CASE_RAW_TEXTS += [
    "  Lead. \t\n Trail .  ",
    'He said "no." Then\u00a0left.\u00a0Fine',
    "?! ?",
]


def make_speech(
    speech_id,
    member="ann",
    party="red",
    date="01/01/2008",
    text="order order",
    **others,
):
    """Build a speech row with a default value for every unspecified column."""
    defaults = dict.fromkeys(SPEECH_COLUMNS, "same") | {
        "speech": text and f"{text.capitalize()}."
    }
    fields = {
        "member_name": member,
        "political_party": party,
        "sitting_date": date,
        "speech_processed": text,
    }
    return {"speech_id": speech_id} | defaults | fields | others


def make_delivery(delivery_id, offset_hours, speech, withdrawn=False):
    """Build a feed record for a speech revised `offset_hours` after the start of the feed."""
    revised_at = datetime(2015, 1, 5) + timedelta(hours=offset_hours)
    return {
        "delivery_id": delivery_id,
        "revised_at": revised_at,
        "withdrawn": withdrawn,
    } | speech


def make_synthetic_speeches(count, seed=1):
    """Generate speeches with party-specific vocabulary, skewed so that member 0 (the chair) gives about a third."""
    rng = random.Random(seed)
    speeches = []
    for i in range(count):
        member = 0 if rng.random() < 1 / 3 else rng.randrange(1, 24)
        party_index = (
            member % len(PARTIES)
            if rng.random() < 0.95
            else rng.randrange(len(PARTIES))
        )
        text = " ".join(
            ["order", *rng.choices(THEMES[party_index], k=rng.randint(6, 30))]
        )
        date = f"{rng.randint(1, 3):02d}/01/{rng.choice([2007, 2008, 2009, 2011])}"
        metadata = {
            "member_region": f"region {rng.randrange(5)}",
            "member_gender": rng.choice(["f", "m"]),
        }
        speeches.append(
            make_speech(
                3 * i, f"member {member}", PARTIES[party_index], date, text, **metadata
            )
        )
    return speeches


def make_edge_case_speeches():
    rng = random.Random(2)
    speeches = make_synthetic_speeches(120)

    def add_speech(**overrides):
        speeches.append(
            rng.choice(speeches[:120])
            | {"speech_id": 2**33 + 40_000 * len(speeches)}
            | overrides
        )

    for date in EDGE_CASE_DATES:
        add_speech(sitting_date=date)
    for text in EDGE_CASE_PROCESSED_TEXTS * 3:
        add_speech(speech_processed=text)
    for raw_text in EDGE_CASE_RAW_TEXTS:
        add_speech(speech=raw_text)
    for column in SPEECH_COLUMNS * 2:
        add_speech(**{column: None})
    for member in ("", "Member 1", "member 1 ", "😀", "～"):
        add_speech(member_name=member)
    for year in (2007, 2009):
        add_speech(
            member_name="silent",
            political_party="mute",
            sitting_date=f"1/1/{year}",
            speech_processed=None,
        )
        add_speech(
            member_name="blank",
            political_party=None,
            sitting_date=f"1/1/{year}",
            speech_processed="",
        )
    add_speech(member_name="undated", political_party="timeless", sitting_date=None)
    add_speech(member_name=None, political_party=None, sitting_date="1/1/1999")
    add_speech(speech_id=-70_000)
    add_speech(speech_id=-1)
    # Give these members overlapping windows of one text so that their profiles are transitively similar.
    for i, start in enumerate([0, 0, 0, 1, 2, 3, 4, 5, 6, 6, 6, 20, 20, 20]):
        text = " ".join(f"clause{position}" for position in range(start, start + 30))
        add_speech(
            member_name=f"stand-in {i // 2}",
            political_party=[None, "red"][i % 2],
            speech_processed=text,
        )
    return speeches


def make_edge_case_feed(speeches):
    rng = random.Random(3)
    speech_ids = [row["speech_id"] for row in rng.sample(speeches, 25)] + list(
        range(10**6, 10**6 + 25)
    )
    feed = []
    for delivery_id in range(150):
        speech_id = speech_ids[0] if delivery_id % 3 == 0 else rng.choice(speech_ids)
        withdrawn = rng.random() < 0.2
        payload = (
            dict.fromkeys(SPEECH_COLUMNS)
            if withdrawn and delivery_id % 2
            else rng.choice(speeches)
        )
        feed.append(
            make_delivery(
                delivery_id,
                7 * rng.randrange(12),
                payload | {"speech_id": speech_id},
                withdrawn,
            )
        )
    feed.append(
        make_delivery(
            150, 0, make_speech(2 * 10**6, "newcomer", text="tax0 tax1 unheard")
        )
    )
    feed += rng.sample(feed, 30)
    rng.shuffle(feed)
    return feed


def to_csv_record(fields):
    """Serialize one record with the standard library CSV writer, without the trailing newline."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(fields)
    return buffer.getvalue()[:-1]


def make_edge_case_records(speeches):
    valid_records = [
        to_csv_record([row["speech_id"], *(row[column] for column in SPEECH_COLUMNS)])
        for row in speeches[100:]
    ]
    padding = ",x" * 12
    edge_cases = [
        "",
        "7,short",
        f"8{padding},surplus",
        f"x9{padding}",
        padding,
        f" 10{padding}",
        "1" * 19 + padding,
        f'"11\n"{padding}',
    ]
    edge_cases += [
        ",",
        '""',
        "#hash,tag",
        f"12{padding}",
        f"012{padding}",
        f'"12"{padding}',
        f"13{padding}",
        f"13{padding}y",
        HEADER,
    ]
    edge_cases += [
        '14,""' + ",x" * 11,
        "14," + ",x" * 11,
        "15" + "," * 12,
        '16,"""",""""""' + ",x" * 10,
        valid_records[0],
    ]
    files = {
        "a.csv": valid_records[::2] + edge_cases,
        "_odd name=50%.csv": valid_records[1::2],
        "empty.csv": [],
    }
    file_records = [
        (name, text) for name, records in files.items() for text in [HEADER, *records]
    ]
    return [
        {"record_id": 5 * n, "file_name": name, "record_text": text}
        for n, (name, text) in enumerate(file_records)
    ]


def make_edge_case_tables():
    speeches = make_edge_case_speeches()
    topic_terms = [
        (0, "tax0"),
        (0, "TAX0"),
        (0, "tax1"),
        (1, "tax1"),
        (1, "ΝΑΥ1"),
        (1, "tax0 tax1"),
        (2, "unspoken"),
    ]
    topic_terms += [
        (3, ""),
        (4, "order"),
        (4, " farm0"),
        (None, "farm1"),
        (5, None),
        (2**40, "мир3"),
    ]
    return {
        "speeches": speeches,
        "speech_sample": speeches[100:] + [speeches[0]] * 61,
        "speech_csv": make_edge_case_records(speeches),
        "speech_feed": make_edge_case_feed(speeches),
        "topic_lexicon": [
            {"topic_id": topic_id, "term": term} for topic_id, term in topic_terms
        ],
        "stop_words": [
            {"word": word}
            for word in ("order", "ORDER", "Echo", "one", " tax1", "", None, "мир0")
        ],
    }


def to_arrow_table(table_name, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def to_dataframe(spark, rows, table_name="speeches"):
    """Create a DataFrame from `rows` using the schema of the given input table."""
    return spark.createDataFrame(
        to_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(data_dir, **tables):
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)

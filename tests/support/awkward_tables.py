"""Generate small input tables that consist mostly of edge cases.

All data is synthetic, including the people, addresses, phone numbers, messages and log entries, as well as
the corruption injected into files and message bodies.
"""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from feedfold.sources.tables import SCHEMAS
from tests.support.results import make_df
from feedfold.status import STATISTIC_COUNTS

START = datetime(2026, 3, 14, 23, tzinfo=UTC)
BUCKETS = ["busy", "busy", "busy", "quiet", "Ünï cödé=%41", ""]
TEXTS = [
    None,
    "",
    " ",
    "plain",
    "NA",
    "null",
    "none",
    " padded ",
    "a,b",
    "a;b|c",
    'say "hi"',
    '"',
    "it's",
    "two\nlines",
    "cr\rlf\r\n",
    "\n\n",
    "back\\slash\\",
    "#hash",
    "tab\t",
    "倉庫 📦",
    "\N{BYTE ORDER MARK}marked",
    "\u2028",
    "$1",
]
FEEDS = [
    (-3, "Rush", "user/orders_rush*.csv", "mstr/rush.csv", "No", ",", '"'),
    (2, "Orders", "user/orders*.csv", "mstr/orders.csv", "No", ",", '"'),
    (5, "Never wins", "user/orders_x*.csv", "mstr/never.csv", "No", ",", '"'),
    (7, "Near stock", "user/stock_[a-m]?_*", "mstr/stock.csv", "Sku", ";", '"'),
    (8, "Far stock", "user/stock_[!a-m]?_*", "mstr/stock.csv", "Sku", "|", "'"),
    (
        9,
        "People by mail",
        "user/mail/*/list*.tsv",
        "mstr/people.csv",
        "E mail",
        "\t",
        '"',
    ),
    (10, "People by number", "user/people(v2)*", "mstr/people.csv", "No", ".", "$"),
    (11, "Partners", "partner/*.csv", "mstr/partner.csv", "Id", ",", '"'),
    (2**40, "Unused", "user/unused*", "mstr/unused.csv", "Id", ",", '"'),
]
# Object key templates, each with the key column and CSV dialect its feed expects.
UPLOAD_KINDS = [
    ("user/orders_rush_{}.csv", "No", ",", '"'),
    ("user/orders/a b/{}.csv", "No", ",", '"'),
    ("user/orders_x{}+fix.csv", "No", ",", '"'),
    ("user/stock_b2_{}", "Sku", ";", '"'),
    ("user/stock_Z1_{}_März", "Sku", "|", "'"),
    ("user/mail/x/y/list{}.tsv", "E mail", "\t", '"'),
    ("user/_draft[{}].csv", "Id", ",", '"'),
    ("user/superuser/" + "long_name/" * 40 + "{}.csv", "Id", ",", '"'),
]
COLUMN_POOLS = {
    "numbers": [
        "7",
        "007",
        "7.0",
        "+7",
        "0.7e1",
        "-7",
        "0",
        "-0.0",
        "70",
        "7e1",
        ".5",
        "5.",
        "1E+2",
        "100",
        "",
        "NA",
    ],
    "integers": [
        "1",
        "+2",
        "003",
        "-9223372036854775808",
        "9223372036854775807",
        "",
        "nan",
    ],
    "huge": ["9223372036854775808", "9223372036854775809", "1", ""],
    "words": [
        "a",
        "A",
        " a",
        "b",
        "7",
        "007",
        "é",
        "e\u0301",
        "",
        "None",
        "x,y",
        "1d",
        "７",
    ],
    "booleans": ["True", "TRUE", "false", ""],
    "nothing": ["", "N/A"],
    "texts": TEXTS[1:],
}


def make_notifications(spark, keys_by_seq):
    """Build notifications for the ``shop`` bucket from a seq-to-key mapping. A None key produces a malformed body."""
    rows = [
        (seq, make_notification_body("shop", key) if key else "{broken")
        for seq, key in keys_by_seq.items()
    ]
    return make_df(spark, "seq bigint, body string", rows)


def write_table(output_dir, name, rows):
    """Write row tuples to Parquet using the schema of the named input table."""
    arrow_types = {
        "bigint": pa.int64(),
        "string": pa.string(),
        "double": pa.float64(),
        "boolean": pa.bool_(),
        "timestamp": pa.timestamp("us", "UTC"),
    }
    schema = pa.schema(
        [
            (column, arrow_types[dtype])
            for column, dtype in map(str.split, SCHEMAS[name].split(","))
        ]
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        f"{output_dir}/{name}.parquet",
    )


def make_notification_body(bucket, key, **record_fields):
    """Return the JSON body of a notification with one record."""
    return json.dumps({"Records": [record(bucket, key, **record_fields)]})


def record(bucket, key, name="ObjectCreated:Put", time=None, size=None, sequencer=None):
    s3_object = {"key": key, "size": size, "sequencer": sequencer}
    return {
        "eventName": name,
        "eventTime": time,
        "s3": {"bucket": {"name": bucket}, "object": s3_object},
    }


def write_edge_case_tables(output_dir, seed=1):
    rng = random.Random(seed)
    objects = _generate_stored_objects(rng)
    tables = {
        "feeds": list(FEEDS),
        "stored_objects": objects,
        "notifications": _generate_notifications(rng, objects),
        "worker_logs": _generate_worker_logs(rng),
        **_generate_typed_feeds(rng),
    }
    for name, rows in tables.items():
        write_table(output_dir, name, rng.sample(rows, len(rows)))


def _generate_csv_text(rng, key, delimiter=",", quote='"'):
    columns = [
        rng.choice([key] * 12 + [key.upper(), f" {key} "]),
        *rng.choices(
            ["v", "V", "w", "", "v.1", "NA", 'q"`.', "z"], k=rng.randint(0, 4)
        ),
    ]
    pools = [
        rng.choice(["numbers", "numbers", "numbers", "words", "nothing"]),
        *rng.choices(list(COLUMN_POOLS), k=len(columns) - 1),
    ]
    column_order = rng.sample(range(len(columns)), len(columns))

    def format_row(fields):
        def format_field(field):
            needs_quotes = field.startswith(quote) or set(field) & {
                delimiter,
                "\r",
                "\n",
            }
            return (
                quote + field.replace(quote, quote * 2) + quote
                if needs_quotes or rng.random() < 0.1
                else field
            )

        return delimiter.join(map(format_field, fields)) + rng.choice(
            ["\n", "\n", "\r\n", "\r", "\n\n"]
        )

    rows = [
        [rng.choice(COLUMN_POOLS[pools[i]]) for i in column_order]
        for _ in range(rng.choice([0, 1, 3, 6, 12]))
    ]
    text = format_row([columns[i] for i in column_order]) + "".join(
        format_row(row[: rng.choice([1, 9, 9, 9, 9])]) for row in rows
    )
    corrupt_variants = [
        "",
        "\r\n\n",
        "\N{BYTE ORDER MARK}",
        text + f"{quote}never closed\n1\n",
        quote + text.replace(quote, ""),
        text + delimiter * 9 + "\nx" + delimiter * 7,
        text.replace(delimiter, ";"),
    ]
    parseable_variants = [
        "\N{BYTE ORDER MARK}" + text,
        "\n" + text,
        text.rstrip("\r\n"),
        text + f"{quote}1{quote}0",
    ]
    return rng.choice(corrupt_variants + parseable_variants * 2 + [text] * 25)


def _generate_stored_objects(rng):
    objects = {}
    for i in range(130):
        template, key_column, delimiter, quote = rng.choice(UPLOAD_KINDS)
        bucket = rng.choice(BUCKETS)
        objects[bucket, template.format(i)] = _generate_csv_text(
            rng, key_column, delimiter, quote
        )
        if rng.random() < 0.1:
            objects[bucket, template.format(i + 1000)] = objects[
                bucket, template.format(i)
            ]
    for bucket in dict.fromkeys(BUCKETS):
        for _, _, _, master_key, key_column, _, _ in rng.sample(FEEDS, 5):
            objects[bucket, master_key] = _generate_csv_text(rng, key_column)
        for extra_key in (
            "partner/drop.csv",
            "User/orders.csv",
            "user/",
            "user/inbox/",
            "stray.csv",
            "old/user/orders.csv",
        ):
            objects[bucket, extra_key] = "" if extra_key.endswith("/") else "Id\n1\n"
    # One master file that is merged on three different key columns.
    objects["busy", "mstr/people.csv"] = "E mail,No\na,1\nb,01\nc,2\n"
    objects["busy", "user/people(v2)_1"] = "No.E mail.Id\n2.d.x\n$3.0$.a.y\n"
    objects["busy", "user/people.csv"] = "Id,E mail\nx,e\nz,e\n"
    objects["quiet", "user/people.csv"] = "Id,v\n1,a\n"
    hour_offsets = [0, 0, 1, 5, 100, 132, 200, 300]
    return [
        (
            *location,
            START
            + timedelta(
                hours=rng.choice(hour_offsets), microseconds=rng.choice([0, 0, -1])
            ),
            text,
        )
        for location, text in objects.items()
    ]


def _generate_notifications(rng, objects):
    malformed_bodies = [
        None,
        "",
        " \t\r\n",
        "ping",
        "null",
        "[]",
        "{}",
        '"Records"',
        '{"Records": "x"}',
        '{"Records": []}',
        '{"records": [1]}',
        '{"Records": {"0": 1}}',
        '{"Records": [null]}',
        '{"Records": [[]]}',
        make_notification_body("busy", 5),
        make_notification_body(None, "user/a"),
        make_notification_body("busy", "user/a")[:-2],
        make_notification_body("busy", "user/a") + " x",
        make_notification_body("busy", "user/a") * 2,
    ]
    locations = [row[:2] for row in objects] + [
        ("busy", key)
        for key in ("", "user/gone.csv", "partner/gone.csv", "user/%", "user/%FF")
    ]
    locations += [("busy", "mstr/orders.csv"), ("busy", "mstr/stock.csv")] * 15

    def generate_record(now):
        bucket, key = rng.choice(locations)
        encoded_key = key.replace("+", "%2B").replace(" ", "+").replace("ä", "%C3%a4")
        event_time = (
            now - timedelta(minutes=rng.choice([0, 0, 15, 16, -2, 3000]))
        ).strftime("%Y-%m-%dT%H:%M:%S.000Z")
        return record(
            bucket,
            rng.choice([key, key, key, encoded_key]),
            name=rng.choice(
                ["ObjectCreated:Put"] * 6
                + ["ObjectRemoved:Delete", "objectcreated:Put", 7, None]
            ),
            time=rng.choice(
                [event_time] * 6
                + [
                    "2026-02-30T00:00:00.000Z",
                    "2026-03-01T24:00:00.000Z",
                    event_time[:19] + "Z",
                    5,
                    None,
                ]
            ),
            size=rng.choice([0, 5, 5, -1, 2**40, 2**63, 5.0, "5", None]),
            sequencer=rng.choice(
                ["0", "00A", "a", "0b", "FF", "1" + "0" * 40, "", "xyz", 12, None]
            ),
        )

    rows, now = [], START
    for seq in sorted(rng.sample(range(-50, 10**12), 330)):
        now += timedelta(
            minutes=rng.choice([0, 0, 0, 1, 5, 5, 10, 15]),
            microseconds=rng.choice([0] * 8 + [1, -1]),
        )
        received_at = now - timedelta(hours=rng.choice([0] * 20 + [9]))
        if rows and rng.random() < 0.1:
            _, queue, message_id, _, body = rng.choice(rows)
        else:
            extra_records = rng.choice(
                [[]] * 6 + [[generate_record(now)], [5, generate_record(now), None]]
            )
            body = (
                malformed_bodies.pop()
                if malformed_bodies and rng.random() < 0.2
                else json.dumps({"Records": [generate_record(now), *extra_records]})
            )
            queue = rng.choice(["main", "main", "Main", ""])
            message_id = f"message-{rng.randrange(1000)}"
        rows.append((seq, queue, message_id, received_at, body))
    return rows


def _generate_typed_feeds(rng):
    upload_ids = sorted(rng.sample(range(-5, 10**11), 16))
    upload_files = [
        (
            upload_id,
            "busy",
            "user/bulk/file.csv",
            rng.choice([None, *(START + timedelta(hours=hour) for hour in range(4))]),
            START
            + timedelta(
                hours=rng.choice([-30, 0, 1, 1, 2]), microseconds=rng.choice([0, 0, 1])
            ),
        )
        for upload_id in [*rng.sample(upload_ids, 13), 10**12]
    ]
    amounts = [None, 0.0, 0.1, 5.0, -1e300, 1.2345678e7, float("nan"), float("inf")]
    emails = [
        None,
        "",
        " ",
        "NA",
        "ann@x.example",
        "Ann@x.example",
        " ann@x.example ",
        "ann@x.example\t",
        "É@x.example",
        "e\u0301@x.example",
        *(f"person{i}@x.example" for i in range(40)),
    ]

    def generate_account_key():
        return rng.choice([None, 1, 1, 1, -1, 2**62, *range(2, 60, rng.choice([1, 7]))])

    def generate_flag():
        return rng.choice([None, True, False])

    def generate_contact():
        phone = rng.choice([None, "", f"+999 {rng.randrange(90)}"])
        contact = (
            rng.choice(emails),
            rng.choice(TEXTS),
            phone,
            rng.choice([None, 1, 99, 100]),
            generate_flag(),
        )
        return rng.choice(
            [
                contact,
                contact,
                ("ann@x.example", None, None, None, rng.choice([None, None, True])),
            ]
        )

    def sample_line_numbers(count):
        return rng.sample(range(-3, 10**10), count)

    account_uploads, contact_uploads = [], []
    for upload_id in upload_ids:
        for line_no in sample_line_numbers(rng.choice([0, 1, 12, 25])):
            postal_code = rng.choice([None, "5", "005", "NA", "", "x"])
            values = (
                rng.choice(TEXTS),
                rng.choice(amounts),
                generate_flag(),
                rng.choice(amounts),
                postal_code,
                *rng.choices(TEXTS, k=2),
            )
            account_uploads.append(
                (
                    upload_id,
                    line_no,
                    generate_account_key(),
                    *rng.choice([values, values, [None] * 7]),
                )
            )
        for line_no in sample_line_numbers(rng.choice([0, 1, 20, 40])):
            email, name, *other_fields = generate_contact()
            contact_uploads.append(
                (
                    upload_id,
                    line_no,
                    rng.choice([*BUCKETS, "new"]),
                    name,
                    email,
                    *other_fields,
                    rng.choice([None, None, "fr"]),
                )
            )
    account_uploads.append((upload_ids[0] - 1, 1, *[None] * 8))
    contact_uploads.append((upload_ids[0] - 1, 1, "once", *[None] * 6))
    account_master = [
        (
            line_no,
            generate_account_key(),
            *rng.choice(
                [
                    [None] * 7,
                    [
                        *rng.choices(TEXTS, k=2),
                        rng.choice(amounts),
                        generate_flag(),
                        rng.choice([None, 5, 2**60 + 1]),
                        rng.choice([None, 5, -12]),
                        rng.choice(TEXTS),
                    ],
                ]
            ),
        )
        for line_no in sample_line_numbers(90)
    ]
    return {
        "upload_files": upload_files,
        "account_master": account_master,
        "account_uploads": account_uploads + rng.sample(account_uploads, 15),
        "contact_master": [
            (line_no, rng.choice([*BUCKETS, "idle"]), *generate_contact())
            for line_no in sample_line_numbers(120)
        ],
        "contact_uploads": contact_uploads + rng.sample(contact_uploads, 15),
    }


def _generate_worker_logs(rng):
    def make_stats_message():
        count_values = [
            "0",
            "1",
            "9",
            "10",
            "100",
            "100",
            "100 ",
            "100",
            "101",
            "1000",
            "1001",
            "+50000",
            "-3",
            "1.0",
            " 5",
            "",
            "9" * 20,
        ]
        lines = [f"mstr_file_name: {rng.choice(['a.csv', 'a.csv  ', 'b: c.csv'])}"]
        lines += [
            f"{name}: {rng.choice(count_values)}"
            for name in [*STATISTIC_COUNTS, "stg_row_count", "xupdate_count"]
        ]
        return "\n".join(
            [
                f"stg_file_name: {rng.choice(['', ' up.csv '])}",
                *rng.sample(lines, len(lines) - 1),
            ]
        )

    def make_start_message():
        bucket = rng.choice(["busy", "busy", "quiet"])
        key = rng.choice(["user/a b/1.csv ", "", "two\nlines"])
        return f"Processing the file: s3://{bucket}/{key}"

    def make_result_message():
        return "Merge Result: " + rng.choice(
            ["Success"] * 6 + ["Error", "Key error", "", "Success ", "success"]
        )

    def make_noise_message():
        return rng.choice(
            [
                "",
                "Completed",
                "Completed ",
                "Merge Result:",
                "Processing the file: s3://nowhere",
                " " + make_start_message(),
                "x\n" + make_result_message(),
            ]
        )

    rows = []
    for run_id, num_files in [(-1, 220), (7, 40), (8, 1), (9, 0), (10**12, 40)]:
        factories = [
            make_result_message,
            make_stats_message,
            *[
                factory
                for _ in range(num_files)
                for factory in (
                    make_start_message,
                    make_stats_message,
                    make_result_message,
                )
            ],
        ]
        factories = [
            rng.choice(
                [factory] * 12
                + [make_noise_message, make_result_message, make_stats_message]
            )
            for factory in factories
        ]
        now = datetime(2026, 2, 21, 20, tzinfo=UTC)
        for entry_no, factory in zip(
            sorted(rng.sample(range(10**9), len(factories))), factories
        ):
            now += timedelta(seconds=rng.choice([0, 0.000001, 1.5, 120, -1]))
            rows.append((run_id, entry_no, "main", now, factory()))
    return rows + rng.sample(rows, 60)

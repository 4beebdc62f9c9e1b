"""Hand-built input rows with known report answers (made up for the tests).

The report day is 2024-01-30 and days are UTC.  The rows cover the window
edges (first and last second of each day), a repeated row, an account with
another status, accounts without contacts, a shared identity, a future and a
missing registration time, excluded and NULL device codes, an orphan link,
bare and quoted counts, a new platform, a platform missing today, key
spellings that merge, a case-sensitive exclusion and a settings row that is
not JSON.
"""

import datetime as dt

AS_OF = dt.date(2024, 1, 30)

USERS_SCHEMA = "uuid string, created_at bigint, reg_platform string, status int, mobile string, email string"
DEVICES_SCHEMA = "user_id string, device_type int, device_id string, created_at bigint"
SNAPSHOTS_SCHEMA = "meta_name string, meta_value string, modified_at timestamp"

USERS = [
    ("u1", 1706436000, "BSNL", 0, "111", "a@example.com"),
    ("u2", 1706486400, "BSNL", 0, "222", None),
    ("u2", 1706486400, "BSNL", 0, "222", None),
    ("u3", 1706572799, "BSNL", 1, "333", None),
    ("u4", 1706572800, "BSNL", 0, None, None),
    ("u5", 1706616000, "BBNL", 0, None, None),
    ("u6", 1706619600, "BBNL", 0, "111", "a@example.com"),
    ("u7", 1706659200, "BSNL", 0, "777", None),
    ("u8", None, None, 0, "888", None),
    ("u9", 1705708800, "WEB", 0, "999", None),
]

_LINKS = [("u1", 1), ("u1", 1), ("u1", 2), ("u2", 1), ("u3", 1), ("u4", 1), ("u5", 1), ("u6", 1),
          ("u6", 3), ("u7", 2), ("u8", 2), ("u9", 2), ("u9", 0), ("u9", 6), ("u9", None), ("ux", 1)]
DEVICES = [(u, t, f"{i:016x}", 1706400000 + i) for i, (u, t) in enumerate(_LINKS)]


def _ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


SNAPSHOTS = [
    ("APP_DOWNLOADS", '{"Android":"999"}', _ts("2024-01-28 06:00:00")),
    ("APP_DOWNLOADS", '{"Android":"160","Fire_TV":"40","LG":"10","Roku":"5"}', _ts("2024-01-29 06:00:00")),
    ("APP_DOWNLOADS", '{"Android":183,"Fire_TV":"44","iOS":"7","Vidaa":"3"}', _ts("2024-01-30 06:00:00")),
    ("APP_DOWNLOADS", '{"Android":"170","Fire TV":"45","roku":"2"}', _ts("2024-01-30 18:00:00")),
    ("OTHER", "not json", _ts("2024-01-30 06:00:00")),
]

D = __import__("decimal").Decimal

EXPECTED = {
    "platform_users": [
        ("Website", 0, 1, 1, None),
        ("Android", 2, 3, 1, D("50.00")),
        ("iOS", 2, 4, 2, D("100.00")),
        ("Total", 4, 8, 4, D("100.00")),
    ],
    "daily_registrations": [
        ("BBNL", 0, 2, 2, None),
        ("BSNL", 2, 1, -1, D("-50.00")),
        ("Total", 2, 3, 1, D("50.00")),
    ],
    "provisioned_users": [
        ("BBNL", 0, 2, 2, None),
        ("BSNL", 3, 4, 1, D("33.33")),
        ("Total", 3, 6, 3, D("100.00")),
    ],
    "download_growth": [
        ("Android", 160, 183, 23, D("14.38")),
        ("iOS", 0, 7, 7, None),
        ("Fire TV", 40, 45, 5, D("12.50")),
        ("roku", 0, 2, 2, None),
        ("LG", 10, 0, -10, D("-100.00")),
        ("Total", 210, 237, 27, D("12.86")),
    ],
}


def frames(spark):
    """The three golden inputs as DataFrames."""
    return (spark.createDataFrame(USERS, USERS_SCHEMA),
            spark.createDataFrame(DEVICES, DEVICES_SCHEMA),
            spark.createDataFrame(SNAPSHOTS, SNAPSHOTS_SCHEMA))


def rows(df):
    return [tuple(r) for r in df.collect()]

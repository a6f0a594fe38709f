"""Schemas of the staging extracts, the request logs and the fifteen typed tables.

Typed tables are described as data: each column carries its Spark type, its
declared width (characters for text, digits for numbers), whether it is
required, and its default.  Keys, references and row checks sit beside them so
that the integrity jobs can evaluate every declared rule table-wide.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S, I, L, D, TS = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DateType(),
    T.TimestampNTZType(),
)

# Column names of the three staging extracts, in their stored order.
ACERVUS_COLUMNS = [
    "title", "main_author", "pub_country", "original_language", "pub_date", "alt_title", "topic",
    "content_notes", "awards", "other_authors", "mention_authors", "isbn", "main_language",
    "other_languages", "edition", "publisher", "extension", "series", "copyright", "pub_place",
    "dimensions", "physical_features", "attached_materials", "notes", "national_lib_id", "url",
    "signature",
]
BUSSTOPS_COLUMNS = [
    "town", "province", "population", "route_id", "lib_passport", "lib_email", "lib_fullname",
    "lib_birthdate", "lib_phone", "lib_address", "cont_start", "cont_end", "plate", "last_itv",
    "next_itv", "stopdate", "stoptime", "address", "has_library",
]
RAW_LOANS_COLUMNS = [
    "user_id", "passport", "name", "surname1", "surname2", "birthdate", "town", "date_time",
    "address", "email", "phone", "signature", "return", "post_date", "post", "likes", "dislikes",
]


def _strings(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, S, True) for n in names])


STAGING_SCHEMAS: dict[str, T.StructType] = {
    "acervus": _strings(ACERVUS_COLUMNS),
    "busstops": _strings(BUSSTOPS_COLUMNS),
    "raw_loans": _strings(RAW_LOANS_COLUMNS),
}


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Request and change logs that stand in for procedure calls and row events.
REQUEST_SCHEMAS: dict[str, T.StructType] = {
    "loan_requests": _struct(("request_id", L), ("user_id", S), ("signature", S), ("request_ts", TS)),
    "reservation_requests": _struct(
        ("request_id", L), ("user_id", S), ("isbn", S), ("date", D), ("request_ts", TS)
    ),
    "return_requests": _struct(("request_id", L), ("signature", S), ("request_ts", TS)),
    "copy_changes": _struct(
        ("change_id", L), ("signature", S), ("condition", S), ("comments", S), ("change_ts", TS)
    ),
    "post_submissions": _struct(
        ("submission_id", L), ("signature", S), ("user_id", S), ("stopdate", D), ("post_date", TS),
        ("text", S), ("likes", I), ("dislikes", I),
    ),
    "award_queries": _struct(("query_id", L), ("award", S)),
}


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    width: int | None = None  # characters for text, digits for integers
    required: bool = False  # declared NOT NULL
    default: object = None


@dataclass(frozen=True)
class ForeignKey:
    child: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]
    cascade: bool = False

    @property
    def rule(self) -> str:
        return f"fk:{self.parent}:{','.join(self.columns)}"


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = field(default_factory=tuple)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        return next(c for c in self.columns if c.name == name)

    @property
    def required(self) -> list[str]:
        """Primary-key columns first, then the other NOT NULL columns, in table order."""
        out = list(self.primary_key)
        out += [c.name for c in self.columns if c.required and c.name not in out]
        return out


def _t(name, pk, *cols, unique=()):
    return Table(name, tuple(cols), tuple(pk), tuple(unique))


C = Column

# The fifteen typed tables, parents before children.  Widths and digit counts
# are those declared for each column.
TABLES: dict[str, Table] = {
    t.name: t
    for t in [
        _t("books", ("title", "author"),
           C("title", S, 200), C("author", S, 100), C("country", S, 50), C("language", S, 50),
           C("pub_date", I, 4), C("alt_title", S, 200), C("topic", S, 200), C("content", S, 2500),
           C("awards", S, 200)),
        _t("more_authors", ("title", "main_author", "alt_authors"),
           C("title", S, 200), C("main_author", S, 100), C("alt_authors", S, 200), C("mentions", S, 200)),
        _t("editions", ("isbn",),
           C("isbn", S, 20), C("title", S, 200, True), C("author", S, 100, True),
           C("language", S, 50, True, "Spanish"), C("alt_languages", S, 50), C("edition", S, 50),
           C("publisher", S, 100), C("extension", S, 50), C("series", S, 50), C("copyright", S, 20),
           C("pub_place", S, 50), C("dimensions", S, 50), C("phy_features", S, 200),
           C("materials", S, 200), C("notes", S, 500), C("national_lib_id", S, 20, True),
           C("url", S, 200),
           unique=(("national_lib_id",),)),
        _t("copies", ("signature",),
           C("signature", S, 5), C("isbn", S, 20, True), C("condition", S, 1, True, "G"),
           C("comments", S, 20), C("deregistered", TS)),
        _t("municipalities", ("town", "province"),
           C("town", S, 50), C("province", S, 22), C("population", I, 5, True)),
        _t("routes", ("route_id",), C("route_id", S, 5)),
        _t("drivers", ("passport",),
           C("passport", S, 17), C("email", S, 100, True), C("fullname", S, 80, True),
           C("birthdate", D, None, True), C("phone", I, 9, True), C("address", S, 100, True),
           C("cont_start", D, None, True), C("cont_end", D)),
        _t("bibuses", ("plate",),
           C("plate", S, 8), C("last_itv", TS, None, True), C("next_itv", D, None, True)),
        _t("assign_drv", ("passport", "taskdate"),
           C("passport", S, 17), C("taskdate", D), C("route_id", S, 5)),
        _t("assign_bus", ("plate", "taskdate"),
           C("plate", S, 8), C("taskdate", D), C("route_id", S, 5, True),
           unique=(("taskdate", "route_id"),)),
        _t("stops", ("town", "province"),
           C("town", S, 50), C("province", S, 22), C("address", S, 100, True),
           C("route_id", S, 5, True), C("stoptime", I, 4, True)),
        _t("services", ("town", "province", "taskdate"),
           C("town", S, 50), C("province", S, 22), C("bus", S, 8, True), C("taskdate", D),
           C("passport", S, 17, True)),
        _t("users", ("user_id",),
           C("user_id", S, 10), C("id_card", S, 17, True), C("name", S, 80, True),
           C("surname1", S, 80, True), C("surname2", S, 80), C("birthdate", D, None, True),
           C("town", S, 50, True), C("province", S, 22, True), C("address", S, 150, True),
           C("email", S, 100), C("phone", I, 9, True), C("type", S, 1, True), C("ban_up2", D)),
        _t("loans", ("signature", "user_id", "stopdate"),
           C("signature", S, 5), C("user_id", S, 10), C("stopdate", D), C("town", S, 50, True),
           C("province", S, 22, True), C("type", S, 1, True), C("time", I, 5, True, 0),
           C("return", TS)),
        _t("posts", ("signature", "user_id", "stopdate"),
           C("signature", S, 5), C("user_id", S, 10), C("stopdate", D), C("post_date", TS, None, True),
           C("text", S, 2000, True), C("likes", I, 7, True, 0), C("dislikes", I, 7, True, 0)),
    ]
}

TABLE_ORDER: list[str] = list(TABLES)

FK = ForeignKey
# The seventeen declared references; cascade=True deletes children with the parent,
# the others block the parent's delete.
FOREIGN_KEYS: list[ForeignKey] = [
    FK("more_authors", ("title", "main_author"), "books", ("title", "author")),
    FK("editions", ("title", "author"), "books", ("title", "author")),
    FK("copies", ("isbn",), "editions", ("isbn",)),
    FK("assign_drv", ("passport",), "drivers", ("passport",), True),
    FK("assign_drv", ("route_id",), "routes", ("route_id",), True),
    FK("assign_bus", ("plate",), "bibuses", ("plate",), True),
    FK("assign_bus", ("route_id",), "routes", ("route_id",), True),
    FK("stops", ("town", "province"), "municipalities", ("town", "province"), True),
    FK("stops", ("route_id",), "routes", ("route_id",)),
    FK("services", ("town", "province"), "stops", ("town", "province"), True),
    FK("services", ("bus", "taskdate"), "assign_bus", ("plate", "taskdate")),
    FK("services", ("passport", "taskdate"), "assign_drv", ("passport", "taskdate")),
    FK("users", ("town", "province"), "municipalities", ("town", "province")),
    FK("loans", ("user_id",), "users", ("user_id",)),
    FK("loans", ("signature",), "copies", ("signature",)),
    FK("loans", ("town", "province", "stopdate"), "services", ("town", "province", "taskdate")),
    FK("posts", ("signature", "user_id", "stopdate"), "loans", ("signature", "user_id", "stopdate"), True),
]

# Copy condition codes: new, good, worn, very worn, deregistered.
CONDITIONS = ["N", "G", "W", "V", "D"]
MAX_OPEN_ITEMS = 2
LOAN_DAYS = 14

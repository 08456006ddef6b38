"""Fixed schemas of the catalogue tables, the change log, the dump and the documents.

Nothing is inferred from data: every reader passes one of these schemas.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
D = T.DoubleType()
B = T.BooleanType()
L = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FILM_WORK = _struct(("id", S), ("title", S), ("description", S), ("creation_date", TS),
                    ("rating", D), ("type", S), ("created", TS), ("modified", TS))
GENRE = _struct(("id", S), ("name", S), ("description", S), ("created", TS), ("modified", TS))
PERSON = _struct(("id", S), ("full_name", S), ("created", TS), ("modified", TS))
GENRE_FILM_WORK = _struct(("id", S), ("film_work_id", S), ("genre_id", S), ("created", TS))
PERSON_FILM_WORK = _struct(("id", S), ("film_work_id", S), ("person_id", S), ("role", S),
                           ("created", TS))
FILM_WORK_CHANGES = _struct(("seq", L), ("op", S), ("id", S), ("title", S), ("description", S),
                            ("creation_date", TS), ("rating", D), ("type", S), ("created", TS),
                            ("modified", TS), ("committed_at", TS))
MOVIE_DUMP = _struct(("doc_id", S), ("index_name", S), ("source", S))
APP_USER = _struct(("id", S), ("email", S), ("first_name", S), ("last_name", S),
                   ("is_active", B), ("is_admin", B))
ACCOUNT_LOGINS = _struct(("id", S), ("email", S), ("first_name", S), ("last_name", S),
                         ("is_active", B), ("is_superuser", B), ("received_at", TS))
API_REQUESTS = _struct(("request_id", L), ("requested_at", TS), ("user_id", S), ("endpoint", S),
                       ("film_id", S), ("search", S), ("ordering", S), ("page", S))

TABLES: dict[str, T.StructType] = {
    "film_work": FILM_WORK,
    "genre": GENRE,
    "person": PERSON,
    "genre_film_work": GENRE_FILM_WORK,
    "person_film_work": PERSON_FILM_WORK,
    "film_work_changes": FILM_WORK_CHANGES,
    "movie_dump": MOVIE_DUMP,
    "app_user": APP_USER,
    "account_logins": ACCOUNT_LOGINS,
    "api_requests": API_REQUESTS,
}

# A person inside a document: {id, name}.
PERSON_REF = _struct(("id", S), ("name", S))
NAMES = T.ArrayType(S, True)
# A film inside a person's document: {id, title, roles}.
FILM_REF = _struct(("id", S), ("title", S), ("roles", NAMES))
PERSONS = T.ArrayType(PERSON_REF, True)

# The ten stored fields of a film document, in collection order.
DOCUMENT_FIELDS = _struct(
    ("title", S), ("description", S), ("imdb_rating", D), ("genres", NAMES),
    ("directors_names", NAMES), ("actors_names", NAMES), ("writers_names", NAMES),
    ("directors", PERSONS), ("actors", PERSONS), ("writers", PERSONS),
)
FIELD_NAMES = [f.name for f in DOCUMENT_FIELDS.fields]
# A collection row: the id plus the ten fields.
COLLECTION = T.StructType([T.StructField("id", S, True)] + DOCUMENT_FIELDS.fields)

"""Layouts of the people API's JSON responses and of the ``user_data`` table.

The response is ``{"results": [person, ...], "info": {...}}``. Two person layouts exist:

* the declared (flat) layout, where city, state, country, postcode and coordinates sit
  beside ``location`` and the timezone sits inside ``coordinates``;
* the nested preset, where all of them sit under ``location``, with the timezone beside
  the coordinates and the postcode as text.

Fields are all nullable; missing keys read as null and unknown keys are ignored. Integer
fields are strict: text in an integer position makes the body not fit the layout.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField,
                               StructType)

CORRUPT_COLUMN = "_corrupt_record"


def _s(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


_NAME = StructType(_s("first", "last", "title"))
_STREET = StructType([StructField("number", LongType()), StructField("name", StringType())])
_TIMEZONE = StructType(_s("offset", "description"))
_LOGIN = StructType(_s("uuid", "username", "password", "salt", "md5", "sha1", "sha256"))
_DATED_AGE = StructType([StructField("date", StringType()), StructField("age", LongType())])
_ID = StructType(_s("name", "value"))
_PICTURE = StructType(_s("large", "medium", "thumbnail"))
_INFO = StructType([StructField("seed", StringType()), StructField("results", LongType()),
                    StructField("page", LongType()), StructField("version", StringType())])


def _person(location: StructType, flat_place: bool) -> StructType:
    fields = [StructField("gender", StringType()), StructField("name", _NAME),
              StructField("location", location)]
    if flat_place:
        fields += [*_s("city", "state", "country"), StructField("postcode", LongType()),
                   StructField("coordinates", StructType(
                       [*_s("latitude", "longitude"), StructField("timezone", _TIMEZONE)]))]
    fields += [StructField("email", StringType()), StructField("login", _LOGIN),
               StructField("dob", _DATED_AGE), StructField("registered", _DATED_AGE),
               *_s("phone", "cell"), StructField("id", _ID), StructField("picture", _PICTURE),
               StructField("nat", StringType())]
    return StructType(fields)


def _response(person: StructType) -> StructType:
    return StructType([StructField("results", ArrayType(person)),
                       StructField("info", _INFO),
                       StructField(CORRUPT_COLUMN, StringType())])


DECLARED = _response(_person(StructType([StructField("street", _STREET)]), flat_place=True))

NESTED_PRESET = _response(_person(StructType([
    StructField("street", _STREET), *_s("city", "state", "country", "postcode"),
    StructField("coordinates", StructType(_s("latitude", "longitude"))),
    StructField("timezone", _TIMEZONE)]), flat_place=False))

# Flat column name for each leaf, in the order of the flattened record. Paths starting with
# ``r.`` are inside one ``results`` element, ``info.`` inside the response's info.
DECLARED_LEAVES = [
    ("r.gender", "gender"),
    ("r.name.title", "title"),
    ("r.name.first", "first_name"),
    ("r.name.last", "last_name"),
    ("r.location.street.name", "street_name"),
    ("r.location.street.number", "street_number"),
    ("r.city", "city"),
    ("r.state", "state"),
    ("r.country", "country"),
    ("r.postcode", "postcode"),
    ("r.coordinates.latitude", "latitude"),
    ("r.coordinates.longitude", "longitude"),
    ("r.coordinates.timezone.offset", "timezone_offset"),
    ("r.coordinates.timezone.description", "timezone_description"),
    ("r.email", "email"),
    ("r.login.uuid", "uuid"),
    ("r.login.username", "login_username"),
    ("r.login.password", "login_password"),
    ("r.login.salt", "login_salt"),
    ("r.login.md5", "login_md5"),
    ("r.login.sha1", "login_sha1"),
    ("r.login.sha256", "login_sha256"),
    ("r.dob.date", "dob_date"),
    ("r.dob.age", "dob_age"),
    ("r.registered.date", "reg_date"),
    ("r.registered.age", "reg_age"),
    ("r.phone", "phone"),
    ("r.cell", "cell"),
    ("r.id.name", "id_name"),
    ("r.id.value", "id_value"),
    ("r.picture.large", "picture_large"),
    ("r.picture.medium", "picture_medium"),
    ("r.picture.thumbnail", "picture_thumbnail"),
    ("r.nat", "nationality"),
    ("info.seed", "seed"),
    ("info.page", "page"),
    ("info.results", "total_results"),
    ("info.version", "version"),
]

# With the nested preset, these leaves move under ``location``.
NESTED_PLACE_LEAVES = {
    "city": "r.location.city",
    "state": "r.location.state",
    "country": "r.location.country",
    "postcode": "r.location.postcode",
    "latitude": "r.location.coordinates.latitude",
    "longitude": "r.location.coordinates.longitude",
    "timezone_offset": "r.location.timezone.offset",
    "timezone_description": "r.location.timezone.description",
}

# user_data table: (column, type, flat column it takes), in table order. The table is
# filled by name, so page goes to txtpage and the result count to txtresults.
USER_DATA_COLUMNS = [
    ("txtgender", StringType(), "gender"),
    ("txttitle", StringType(), "title"),
    ("txtfirstname", StringType(), "first_name"),
    ("txtlastname", StringType(), "last_name"),
    ("txtstreetname", StringType(), "street_name"),
    ("intstreetnumber", IntegerType(), "street_number"),
    ("txtcity", StringType(), "city"),
    ("txtstate", StringType(), "state"),
    ("txtcountry", StringType(), "country"),
    ("intpostalcode", IntegerType(), "postcode"),
    ("txtlatitude", StringType(), "latitude"),
    ("txtlongitude", StringType(), "longitude"),
    ("txttimezoneoffset", StringType(), "timezone_offset"),
    ("txttimezonedescription", StringType(), "timezone_description"),
    ("txtemail", StringType(), "email"),
    ("txtloginuuid", StringType(), "uuid"),
    ("txtloginusername", StringType(), "login_username"),
    ("txtloginpassword", StringType(), "login_password"),
    ("txtloginsalt", StringType(), "login_salt"),
    ("txtloginmd5", StringType(), "login_md5"),
    ("txtloginsha1", StringType(), "login_sha1"),
    ("txtsha256", StringType(), "login_sha256"),
    ("txtdobdate", StringType(), "dob_date"),
    ("intdobage", IntegerType(), "dob_age"),
    ("txtregdate", StringType(), "reg_date"),
    ("txtregage", StringType(), "reg_age"),
    ("txtphone", StringType(), "phone"),
    ("txtcell", StringType(), "cell"),
    ("txtidname", StringType(), "id_name"),
    ("txtidvalue", StringType(), "id_value"),
    ("txtpicturelarge", StringType(), "picture_large"),
    ("txtpicturemedium", StringType(), "picture_medium"),
    ("txtpicturethumbnail", StringType(), "picture_thumbnail"),
    ("txtnationality", StringType(), "nationality"),
    ("txtinfoseed", StringType(), "seed"),
    ("txtresults", StringType(), "total_results"),
    ("txtpage", StringType(), "page"),
    ("txtversion", StringType(), "version"),
]

USER_DATA_DDL = ", ".join(f"{c} {t.simpleString().upper()}" for c, t, _ in USER_DATA_COLUMNS)

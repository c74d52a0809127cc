"""A hand-checked miniature load: eight observations and eight trips as raw landed text.

The station id 999999 and every row below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

WEATHER_HEADER = "  USAF  WBAN YR--MODAHRMN DIR SPD GUS CLG SKC L M H  VSB MW MW MW MW AW AW AW AW W TEMP DEWP"
OBSERVATIONS = [
    "999999 99999 201501051251 270 10 *** 722 OVC * * * 10.0 61 ** ** ** 10 ** ** ** *   39 20 1015.0 29.97 1014.0 *** *** 0.05 ***** ***** ***** **",
    "999999 99999 201501051330 270 10 *** 722 OVC * * * 10.0 71 ** ** ** ** ** ** ** *   30 20 1015.0 29.97 1014.0 *** *** 0.01 ***** ***** ***** **",
    "999999 99999 201501051331 270 10 *** 722 CLR * * * 10.0 ** ** ** ** ** ** ** ** 8   -1 -9 1015.0 29.97 1014.0 *** *** 0.00 ***** ***** ***** **",
    "999999 99999 201501051451 270 10 *** 722 CLR * * * 10.0 ** ** ** ** ** ** ** ** * **** 20 1015.0 29.97 1014.0 *** *** 0.00 ***** ***** ***** **",
    "999999 99999 201501051510 270 10 *** 722 CLR * * * 10.0 ** ** ** ** ** ** ** ** *   35 20 1015.0 29.97 1014.0 *** *** 0.00 ***** ***** ***** **",
    "999999 99999 201507050051 270 10 *** 722 OVC * * * 10.0 51 ** ** ** ** ** ** 95 *  100 70 1015.0 29.97 1014.0 *** *** 0.40 ***** ***** ***** **",
    "999999 99999 201511010451 270 10 *** 722 OVC * * * 10.0 51 ** ** ** ** ** ** ** *   60 50 1015.0 29.97 1014.0 *** *** 0.01 ***** ***** ***** **",
    "999999 99999 201511010551 270 10 *** 722 OVC * * * 10.0 63 ** ** ** ** ** ** ** *   55 50 1015.0 29.97 1014.0 *** *** 0.10 ***** ***** ***** **",
]
TRIP_HEADER = "VendorID,rest of header is ignored"
TRIPS = [
    "1,2015-01-05 08:05:00,2015-01-05 08:15:00,1,.50,-74.0,40.75,1,N,-73.9975,40.7515,1,5,0,0.5,1,0,0.3,6.8",
    "2,2015-01-05 08:59:59,2015-01-05 09:10:00,1,.50,-74.0,40.75,1,N,-73.9975,40.7515,1,5,0,0.5,1,0,0.3,6.8",
    "1,2015-01-05 09:00:00,2015-01-05 09:10:00,1,.50,-73.9975,40.7515,1,N,-73.99609375,40.75390625,1,5,0,0.5,1,0,0.3,6.8",
    "1,2015-01-05 10:15:00,2015-01-05 10:25:00,1,.50,-74.1,40.6,1,N,-73.9975,40.7515,1,5,0,0.5,1,0,0.3,6.8",
    TRIP_HEADER,
    "1,2015-01-05 11:00:00,2015-01-05 11:10:00,1,.50,-74.0,40.75,1,N,-73.9975,40.7515,1,5,0,0.5,1,0,0.3,6.8",
    "1,2015-01-05 08:30:00,2015-01-05 08:40:00,1,.50,-74.0,40.75,1,N,0,0,1,5,0,0.5,1,0,0.3,6.8",
    "2,2015-07-04 21:30:00,2015-07-04 21:40:00,1,.50,-73.9975,40.7515,1,N,-73.99609375,40.7515,1,5,0,0.5,1,0,0.3,6.8",
    "2,2015-11-01 01:30:00,2015-11-01 01:40:00,1,.50,-74.0,40.75,1,,-74.0,40.75,1,5,0,0.5,1,0,0.3,6.8",
]

LINES_SCHEMA = "source_file string, line_no bigint, loaded_at timestamp_ntz, line string"


def weather_lines(spark):
    landed = dt.datetime(2016, 1, 4, 6, 0)
    rows = [("weather/w.txt", i, landed, line) for i, line in enumerate([WEATHER_HEADER] + OBSERVATIONS)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def trip_lines(spark):
    landed = dt.datetime(2016, 1, 5, 0, 0)
    rows = [("trips/t.csv", i, landed, line) for i, line in enumerate([TRIP_HEADER] + TRIPS)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


EXPECTED_CUBE = {
    (1, 0, 2, "Rain", 2, "pickup", 0, 0): 2,
    (1, 0, 2, "Rain", 2, "dropoff", 1, 2): 2,
    (1, 0, 2, "NoPrecipitation", 0, "pickup", 1, 2): 1,
    (1, 0, 2, "NoPrecipitation", 0, "dropoff", 4, 4): 1,
    (7, 5, 5, "ShoweryPrecipitation", 6, "pickup", 1, 2): 1,
    (7, 5, 5, "ShoweryPrecipitation", 6, "dropoff", 1, 4): 1,
    (11, 6, 0, "Drizzle", 4, "pickup", 0, 0): 1,
    (11, 6, 0, "Drizzle", 4, "dropoff", 0, 0): 1,
}

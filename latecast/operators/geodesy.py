"""Shortest surface distance on the WGS-84 ellipsoid, in generated JVM code.

The method is the closed form of second order in the flattening from P. D. Thomas, "Spheroidal Geodesics"
(1970), whose letters the steps keep. It is within one part in a million up to 15,000 km and within 0.2%
between opposite sides of the globe. Places are first turned into unit vectors, once each, so that a pair
costs a single arc tangent.
"""

from pyspark.sql import DataFrame

from latecast.functions.literals import sql_double

EQUATORIAL_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563

# Towards the antipode the second-order term diverges, so beyond this arc, in radians, it is left out.
_SECOND_ORDER_THRESHOLD = 3.0

# A squared chord of less than 0.1 mm is rounding noise, such as that between two sums of the same points.
_SAME_POINT_TOLERANCE = 1e-22


def with_unit_vector(
    places: DataFrame, latitude: str, longitude: str, name: str
) -> DataFrame:
    """Add ``<name>_x``, ``_y`` and ``_z``: the place on the unit sphere of reduced latitudes.

    They are null unless the latitude is within 90 degrees and the longitude is finite.
    """
    valid = f"abs({latitude}) <= 90 AND abs({longitude}) < double('inf')"
    angles = places.selectExpr(
        "*",
        f"IF({valid}, atan({sql_double(1 - FLATTENING)} * tan(radians({latitude}))), NULL) AS _north",
        f"radians({longitude} % 360) AS _east",
    )
    return angles.selectExpr(
        "* EXCEPT (_north, _east)",
        f"cos(_north) * cos(_east) AS {name}_x",
        f"cos(_north) * sin(_east) AS {name}_y",
        f"sin(_north) AS {name}_z",
    )


def with_distance_km(pairs: DataFrame, start: str, end: str, name: str) -> DataFrame:
    """Add the distance between two places of ``with_unit_vector``. A place is exactly 0 from itself."""

    def squared_length(sign: str) -> str:
        return " + ".join(
            f"pow({start}_{axis} {sign} {end}_{axis}, 2)" for axis in "xyz"
        )

    steps = {
        "_apart": squared_length("-"),
        "_together": squared_length("+"),
        "_arc": "2 * atan2(sqrt(_apart), sqrt(_together))",
        "_sin": "sqrt(_apart * _together) / 2",
        "_cos": "(_together - _apart) / 4",
        "_u": f"IF(_together = 0, 1, 2 * pow({start}_z + {end}_z, 2) / _together)",
        "_v": f"IF(_apart = 0, 0, 2 * pow({start}_z - {end}_z, 2) / _apart)",
        "_t": "IF(_sin = 0, 1, _arc / _sin)",
        "_x": "least(_u + _v, 2)",
        "_y": "_u - _v",
    }
    first_order = f"{sql_double(FLATTENING / 4)} * (_t * _x - _y)"
    second_order = f"""{sql_double(FLATTENING**2 / 64)} * (
        _x * (8 * _t * _t * _cos + _x * (_t - _cos * (4 * _t * _t - 1)))
        - _y * (8 * _t * _t + 2 * _cos * _y)
        + 4 * _t * _t * _x * _y
    )"""
    correction = f"{first_order} - IF(_arc < {sql_double(_SECOND_ORDER_THRESHOLD)}, {second_order}, 0)"
    distance = f"{sql_double(EQUATORIAL_RADIUS_KM)} * (_arc - _sin * ({correction}))"
    return pairs.selectExpr(
        "*",
        *(f"{formula} AS {step}" for step, formula in steps.items()),
        f"IF(_apart < {sql_double(_SAME_POINT_TOLERANCE)}, 0, {distance}) AS {name}",
    ).drop(*steps)

"""H3 spatial indexing for hexagonal neighbourhood cells.

H3 projects the Earth onto an icosahedron with a hexagonal lattice on each face. A cell index
encodes one of 122 base cells, followed by one digit per resolution that selects one of seven
children. This implementation uses only column expressions, so no native library is needed. Its two
small lookup tables are derived from the icosahedron's geometry.
"""

import cmath
import json
import math
from collections.abc import Callable, Sequence
from functools import cache
from itertools import product

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    coalesce,
    concat,
    floor,
    format_string,
    from_json,
    get,
    lit,
    pmod,
    shiftleft,
    size,
    struct,
    transform,
    when,
)

from rillwatch.functions.binding import let
from rillwatch.functions.geo import unit_vector

# Cells of about 0.74 square kilometres. Each coarser resolution has seven times the cell area.
DEFAULT_RESOLUTION = 8
MAX_RESOLUTION = 15

# H3 faces 0 to 19: latitude and longitude of the centre, and the azimuth of the
# lattice's i axis, in radians.
ICOSAHEDRON_FACES = (
    (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
    (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
    (1.054751253523952054, -1.347517358900396623, 0.780213654393430055),
    (0.600191595538186799, -0.450603909469755746, 0.430469363979999913),
    (0.491715428198773866, 0.401988202911306943, 6.130269123335111400),
    (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
    (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
    (0.427370518328979641, -1.888876200336285401, 3.532912002790141181),
    (-0.079066118549212831, -0.733429513380867741, 3.494305004259568154),
    (-0.230961644455383637, 0.506495587332349035, 3.003214169499538391),
    (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
    (0.230961644455383637, -2.635097066257444203, 0.138378484090254847),
    (-0.172745327415618701, -1.463445768309359553, 0.448714947059150361),
    (-0.605929321571350690, -0.187669323777381622, 0.158629650112549365),
    (-0.427370518328979641, 1.252716453253507838, 5.891865957979238535),
    (-0.600191595538186799, 2.690988744120037492, 2.711123289609793325),
    (-0.491715428198773866, -2.739604450678486295, 3.294508837434268316),
    (-0.803582649718989942, -1.893195233972397139, 3.804819692245439833),
    (-1.307747883455638156, -0.604647643711872080, 3.664438879055192436),
    (-1.054751253523952054, 1.794075294689396615, 2.361378999196363184),
)
# The home face of each base cell, which defines its orientation. Base cells are numbered from
# north to south.
BASE_CELL_HOME_FACES = """
    1 2 1 2 0 1 1 2 0 2 1 1 3 3 11 4 0 6 0 2 7 2 0 6 10 6 3 11 4 3
    0 4 5 0 7 11 7 10 12 6 7 4 3 3 4 6 11 8 5 14 5 12 10 4 12 7 11 10 13 10
    11 9 8 6 8 9 14 5 16 8 5 12 7 12 10 9 13 16 15 15 16 14 13 5 8 14 9 14 17 12
    16 17 15 16 9 15 13 8 13 17 19 14 19 17 13 17 16 9 15 15 18 18 19 17 19 18 18 19 19 18
    19 18
"""
# The digits of a cell's six outer children, counter-clockwise from the i axis. The centre child
# is 0, and the pentagons at the icosahedron's vertices have no digit 1.
DIRECTION_DIGITS = (4, 6, 2, 3, 1, 5)

# Lattice points are complex numbers i + j * _J_AXIS. Directions are in units of 60 degrees.
_J_AXIS = cmath.rect(1, 2 * math.pi / 3)
_NEIGHBOR_OFFSETS = ((1, 0), (1, 1), (0, 1), (-1, 0), (-1, -1), (0, -1))
_PENTAGON_DIRECTIONS = (3, 5, 0, 1, 2)
_BASE_SPACING = (3 - math.sqrt(5)) / 2
_BASE_COORD_RANGE = range(-2, 3)


def cell_index(position: Column, resolution: int = DEFAULT_RESOLUTION) -> Column:
    """Return the H3 index of a ``struct<lat, lon>`` position, or null if the position is null."""
    if not 0 <= resolution <= MAX_RESOLUTION:
        raise ValueError(
            f"resolution must be from 0 to {MAX_RESOLUTION}, not {resolution}"
        )

    def compute_index(point: Column) -> Column:
        cell = let(
            array(*unit_vector(point)),
            lambda vector: _vector_to_cell(vector, resolution),
        )
        levels = _json_literal(list(range(resolution, 0, -1)), "array<int>")
        return when(
            point.isNotNull(), aggregate(levels, cell, _parent_cell, _pack_cell_index)
        )

    return let(position, compute_index)


def cell_index_to_hex(cell: Column) -> Column:
    """Format a cell index as the hexadecimal string that mapping tools expect."""
    return when(cell.isNotNull(), format_string("%x", cell))


def _json_literal(value: Sequence, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _cell_struct(face: Column, i: Column, j: Column, path: Column) -> Column:
    """Build a struct of a face, lattice coordinates and the direction path to the finest cell."""
    return struct(face.alias("face"), i.alias("i"), j.alias("j"), path.alias("path"))


def _vector_to_cell(vector: Column, resolution: int) -> Column:
    """Project a unit vector onto the nearest face and return the hexagon that contains it."""
    faces = _json_literal(_face_projections(resolution), "array<array<array<double>>>")

    def dot(axis: Column) -> Column:
        return vector[0] * axis[0] + vector[1] * axis[1] + vector[2] * axis[2]

    def find_hexagon(face: Column, projected: Column) -> Column:
        # Three families of parallel lines divide the plane into triangles, each inside one hexagon.
        i = projected[1] / projected[0]
        j = projected[2] / projected[0]
        a = floor(2 * i - j)
        b = floor(i + j)
        c = floor(2 * j - i)
        nearest_ij = floor((a + b + 2) / 3), floor((b + c + 2) / 3)
        return _cell_struct(face, *nearest_ij, _json_literal([], "array<int>"))

    def find_cell_on_face(face: Column) -> Column:
        return let(
            transform(get(faces, face), dot),
            lambda projected: find_hexagon(face, projected),
        )

    face_similarities = transform(
        faces, lambda axes, n: struct(dot(axes[0]), n.alias("face"))
    )
    return let(array_max(face_similarities)["face"], find_cell_on_face)


def _parent_cell(cell: Column, level: Column) -> Column:
    """Return the parent cell, prepending this child's direction (null for centre) to the path."""

    def compute_parent(to_parent_numerators: Callable) -> Column:
        direction_by_remainder = {
            to_parent_numerators(*offset)[0] % 7: direction
            for direction, offset in enumerate(_NEIGHBOR_OFFSETS)
        }
        directions = _json_literal(
            [direction_by_remainder.get(remainder) for remainder in range(7)],
            "array<int>",
        )
        i, j = to_parent_numerators(cell["i"], cell["j"])
        direction = get(directions, pmod(i, lit(7)).cast("int"))
        path = concat(array(direction), cell["path"])
        return _cell_struct(cell["face"], floor((i + 3) / 7), floor((j + 3) / 7), path)

    parent_if_odd = compute_parent(lambda i, j: (3 * i - j, i + 2 * j))
    parent_if_even = compute_parent(lambda i, j: (2 * i + j, 3 * j - i))
    return when(level % 2 == 1, parent_if_odd).otherwise(parent_if_even)


def _pack_cell_index(cell: Column) -> Column:
    """Pack the cell mode, resolution, base cell and 3-bit digits into an H3 index."""
    path = cell["path"]
    digits = _json_literal(DIRECTION_DIGITS, "array<long>")
    table_index = (cell["face"] * 25 + (cell["i"] + 2) * 5 + cell["j"] + 2).cast("int")
    base_cell = get(
        _json_literal(
            _build_base_cell_table(), "array<struct<number:long,turns:array<int>>>"
        ),
        table_index,
    )
    header = (1 << 14) + shiftleft(size(path), 7) + base_cell["number"]
    padding_digits = array_repeat(lit(7), MAX_RESOLUTION - size(path))

    def to_rotated_digits(rotations: Column) -> Column:
        return transform(
            path,
            lambda direction: coalesce(
                get(digits, (direction + rotations) % 6), lit(0)
            ),
        )

    leading_direction = coalesce(
        get(F.filter(path, lambda direction: direction.isNotNull()), 0), lit(0)
    )
    path_digits = let(get(base_cell["turns"], leading_direction), to_rotated_digits)
    return aggregate(
        concat(path_digits, padding_digits), header, lambda acc, digit: acc * 8 + digit
    )


@cache
def _face_basis(face: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a face's centre and its two in-plane unit axes, packed as one complex vector."""
    lat, lon, azimuth = ICOSAHEDRON_FACES[face]
    centre = np.array(
        [math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)]
    )
    east = np.array([-math.sin(lon), math.cos(lon), 0.0])
    i_axis = math.cos(azimuth) * np.cross(centre, east) + math.sin(azimuth) * east
    return centre, i_axis + 1j * np.cross(centre, i_axis)


@cache
def _face_projections(resolution: int) -> list:
    """Return each face's centre and the two vectors that project onto its lattice coordinates."""
    # Lattice spacing shrinks by sqrt(7) per resolution, and odd resolutions are slightly rotated.
    spacing = (
        _BASE_SPACING
        / 7 ** (resolution // 2)
        / (3 + _J_AXIS).conjugate() ** (resolution % 2)
    )
    projections = []
    for face in range(len(ICOSAHEDRON_FACES)):
        centre, axes = _face_basis(face)
        scaled_axes = axes / spacing
        j = scaled_axes.imag / _J_AXIS.imag
        projections.append(
            [centre.tolist(), (scaled_axes.real + j / 2).tolist(), j.tolist()]
        )
    return projections


def _project_to_sphere(face: int, point: complex) -> np.ndarray:
    centre, axes = _face_basis(face)
    vector = centre + _BASE_SPACING * (axes * point.conjugate()).real
    return vector / np.linalg.norm(vector)


def _count_ccw_rotations(
    axis: np.ndarray, start: np.ndarray, end: np.ndarray, num_sides: int
) -> int:
    """Count counter-clockwise steps of 360 / ``num_sides`` degrees from ``start`` to ``end``."""
    start = np.cross(axis, start)
    end = np.cross(axis, end)
    angle = math.atan2(axis @ np.cross(start, end), start @ end)
    return round(angle / math.tau * num_sides) % num_sides


@cache
def _build_base_cell_table() -> list[dict]:
    """Build the lookup table from face and resolution 0 lattice point to base cell.

    Each entry holds the base cell number and the rotations into that cell's coordinate system.
    Five faces meet at a pentagon, so its rotations depend on the first non-centre child direction.
    """
    lattice_points = [
        (f, i + j * _J_AXIS)
        for f, i, j in product(
            range(len(ICOSAHEDRON_FACES)), _BASE_COORD_RANGE, _BASE_COORD_RANGE
        )
    ]
    on_face_points = [
        (f, p)
        for f, p in lattice_points
        if all((p * _J_AXIS**k).real > -1.01 for k in range(3))
    ]
    centre_by_z = {
        round(_project_to_sphere(*face_point)[2], 6): _project_to_sphere(*face_point)
        for face_point in on_face_points
    }
    centres = np.array([centre_by_z[z] for z in sorted(centre_by_z, reverse=True)])
    home_faces = [int(face) for face in BASE_CELL_HOME_FACES.split()]

    cells = []
    for face, point in lattice_points:
        base_cell = int(np.argmax(centres @ _project_to_sphere(face, point)))
        (centre, axes), (home_centre, home_axes) = _face_basis(face), _face_basis(
            home_faces[base_cell]
        )
        if (face, point) in on_face_points and abs(point) > 1.9:
            face_offset = _count_ccw_rotations(
                centres[base_cell], home_centre, centre, 5
            )
            inward_direction = round(cmath.phase(-point) / math.tau * 6)
            direction_offsets = [
                (direction - inward_direction + 3) % 6 - 3 for direction in range(6)
            ]
            target_directions = [
                _PENTAGON_DIRECTIONS[(face_offset + offset) % 5]
                for offset in direction_offsets
            ]
            rotations = [
                (target - direction) % 6
                for direction, target in enumerate(target_directions)
            ]
        else:
            rotations = [
                _count_ccw_rotations(centres[base_cell], home_axes.real, axes.real, 6)
            ] * 6
        cells.append({"number": base_cell, "turns": rotations})
    return cells

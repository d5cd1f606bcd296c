"""Exact, vectorised neighbour search within one task, over the stations in and around a grid cell.

Station pairs are only materialized as small blocks of a boolean adjacency matrix. The cell's own stations
(hosts) are bisected until a block fits the size limit. Stations in range of all or none of a block's hosts
skip the pairwise distance check, so a dense cluster costs little more than sorting its readings.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_ENTRIES = 1 << 21
_ROUNDING = 1e-12


class _HostBlock(NamedTuple):
    """A block of hosts with their common neighbours (`sure`), candidates (`unsure`) and adjacency (`near`)."""

    hosts: np.ndarray
    sure: np.ndarray
    unsure: np.ndarray
    near: np.ndarray


class _CellMatrices:
    """Rows (wsid, time, value, x, y, z, is_host) pivoted into time-by-station matrices."""

    def __init__(self, rows: pa.Table, chord: float):
        self.chord = chord
        self.station = (
            rows["wsid"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        self.times, self.time = np.unique(rows["time"].to_numpy(), return_inverse=True)
        _, self.first_rows = np.unique(self.station, return_index=True)
        self.points = np.stack(
            [rows[axis].to_numpy()[self.first_rows] for axis in "xyz"], axis=1
        )
        self.is_host = rows["is_host"].to_numpy()
        self.values = np.full((len(self.times), len(self.points)), np.nan)
        self.values[self.time, self.station] = rows["value"].to_numpy()
        self.present = ~np.isnan(self.values)

    def blocks(self) -> Iterator[_HostBlock]:
        hosts = np.unique(self.station[self.is_host])
        pending = [
            (hosts, np.zeros(len(self.points), bool), np.arange(len(self.points)))
        ] * bool(len(hosts))
        while pending:
            hosts, common_mask, candidates = pending.pop()
            host_points = self.points[hosts]
            centre = (host_points.min(axis=0) + host_points.max(axis=0)) / 2
            bounding_radius = (
                np.linalg.norm(host_points - centre, axis=1).max() + _ROUNDING
            )
            signed_distances = (
                np.linalg.norm(self.points[candidates] - centre, axis=1) - self.chord
            )
            common_mask = common_mask.copy()
            common_mask[candidates[signed_distances < -bounding_radius]] = True
            candidates = candidates[np.abs(signed_distances) <= bounding_radius]
            if (
                len(hosts) > 1
                and len(hosts) * len(candidates) * len(self.times) > _BLOCK_ENTRIES
            ):
                sorted_hosts = hosts[
                    np.argsort(host_points[:, np.ptp(host_points, axis=0).argmax()])
                ]
                pending += [
                    (half, common_mask, candidates)
                    for half in np.array_split(sorted_hosts, 2)
                ]
            else:
                squared_distances = (
                    (host_points[:, None] - self.points[candidates]) ** 2
                ).sum(axis=2)
                yield _HostBlock(
                    hosts, common_mask, candidates, squared_distances <= self.chord**2
                )

    def of_hosts(self, rows: pa.Table, **matrices: np.ndarray) -> pa.Table:
        """Return the host rows, with one column per matrix looked up by time and station."""
        matrix_columns = {
            name: matrix[self.time, self.station] for name, matrix in matrices.items()
        }
        base_columns = {name: rows[name] for name in ("wsid", "time", "value")}
        return pa.table(base_columns | matrix_columns).filter(rows["is_host"])


def neighbour_medians(chord: float, rows: pa.Table) -> pa.Table:
    """Return the count and median of neighbour values at the time of each host reading, excluding its own."""
    cell = _CellMatrices(rows, chord)
    counts = np.zeros(cell.values.shape, np.int64)
    medians = np.zeros(cell.values.shape)
    sort_order = np.argsort(cell.values, axis=1)
    sorted_values = np.take_along_axis(cell.values, sort_order, 1)
    positions = np.argsort(sort_order, axis=1)
    for block in cell.blocks():
        ranking = _NeighbourRanks(block, sort_order, positions)
        count = ranking.neighbours_among_lowest(cell.present.sum(axis=1, keepdims=True))
        median_positions = (
            ranking.place_of(rank) for rank in ((count + 1) // 2, count // 2 + 1)
        )
        counts[:, block.hosts] = count
        medians[:, block.hosts] = sum(
            np.take_along_axis(sorted_values, pos, 1) / 2 for pos in median_positions
        )
    return cell.of_hosts(rows, neighbour_count=counts, neighbour_median=medians)


def neighbour_sums(chord: float, rows: pa.Table) -> pa.Table:
    """For each host row without a value, return the count and sum of neighbour values at that time."""
    cell = _CellMatrices(rows, chord)
    # Track non-finite values separately: they corrupt a matrix product even when multiplied by 0.
    has_value = np.zeros_like(cell.present)
    has_value[cell.time, cell.station] = ~cell.is_host
    finite_values = np.where(np.isfinite(cell.values), cell.values, 0)
    layers = np.stack(
        [
            has_value,
            finite_values,
            *(has_value & ~(sign * cell.values < np.inf) for sign in (1, -1)),
        ]
    )
    totals = np.zeros(layers.shape)
    for hosts, common_mask, candidates, adjacency in cell.blocks():
        totals[..., hosts] = (
            layers[..., common_mask].sum(axis=2, keepdims=True)
            + layers[..., candidates] @ adjacency.T
        )
    count, total, pos_inf, neg_inf = totals
    total = np.select(
        [pos_inf * neg_inf > 0, pos_inf > 0, neg_inf > 0],
        [np.nan, np.inf, -np.inf],
        total,
    )
    return cell.of_hosts(
        rows, neighbour_count=count.astype(np.int64), neighbour_sum=total
    )


def touching_cliques(chord: float, rows: pa.Table) -> pa.Table:
    """Return, per time, the clique pairs linked by two neighbours with values, host clique first."""
    cell = _CellMatrices(rows, chord)
    clique_ids, station_clique = np.unique(
        rows["clique"].to_numpy()[cell.first_rows], return_inverse=True
    )
    is_linked = np.zeros((len(cell.times), len(clique_ids), len(clique_ids)), bool)
    for hosts, common_mask, candidates, adjacency in cell.blocks():
        for host_clique in np.unique(station_clique[hosts]):
            is_member = station_clique[hosts] == host_clique
            has_value = cell.present[:, hosts[is_member]]
            in_range = has_value.any(axis=1, keepdims=True) & common_mask
            in_range[:, candidates] = (
                has_value @ adjacency[is_member].astype(np.float32) > 0
            )
            times, stations = np.nonzero(in_range & cell.present)
            is_linked[times, host_clique, station_clique[stations]] = True
    times, src, dst = np.nonzero(np.triu(is_linked, 1))
    return pa.table(
        {
            "time": cell.times[times],
            "clique": clique_ids[src],
            "near_clique": clique_ids[dst],
        }
    )


class _NeighbourRanks:
    """Rank and select queries for the neighbours of a block's hosts, over each time's ascending values."""

    def __init__(
        self, block: _HostBlock, sort_order: np.ndarray, positions: np.ndarray
    ):
        self._times = np.arange(len(sort_order))[:, None]
        self._hosts = np.arange(len(block.hosts))
        self._size = sort_order.shape[1]
        self._own_places = positions[:, block.hosts]
        self._sure = _prefix_counts(block.sure[sort_order])
        self._unsure = _prefix_counts(np.isin(sort_order, block.unsure))
        self._near = _prefix_counts(
            block.near[:, np.argsort(positions[:, block.unsure], axis=1)]
        )

    def neighbours_among_lowest(self, size: np.ndarray) -> np.ndarray:
        in_range_count = self._near[
            self._hosts, self._times, self._unsure[self._times, size]
        ]
        return (
            self._sure[self._times, size] + in_range_count - (self._own_places < size)
        )

    def place_of(self, rank: np.ndarray) -> np.ndarray:
        """Binary search for the sorted position of each host's neighbour with the given 1-based rank."""
        position = np.zeros_like(self._own_places)
        for bit in reversed(range(self._size.bit_length())):
            next_position = np.minimum(position + (1 << bit), self._size - 1)
            position = np.where(
                self.neighbours_among_lowest(next_position) < rank,
                next_position,
                position,
            )
        return position


def _prefix_counts(flags: np.ndarray) -> np.ndarray:
    """Return the cumulative count of set flags along the last axis, with a leading 0."""
    counts = np.zeros((*flags.shape[:-1], flags.shape[-1] + 1), np.int32)
    np.cumsum(flags, axis=-1, dtype=np.int32, out=counts[..., 1:])
    return counts

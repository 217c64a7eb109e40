"""Reference implementations of the beam mesh traversal and load set selection jobs."""

from collections import defaultdict

from loadcrest.layouts import AREAS, METRICS
from tests.support import read_rows


def values_by_element(dataset: str) -> dict[tuple[int, str], list[float]]:
    """Deduplicate result rows and return the sorted values for each element and metric."""
    rows = {
        (r["source_db"], r["table_ord"], r["row_ord"]): r
        for r in read_rows(dataset, "result_rows")
    }
    values = defaultdict(list)
    for row in rows.values():
        for name in METRICS:
            if (
                row["elem_id"] is not None
                and row[name] is not None
                and row[name] == row[name]
            ):
                values[row["elem_id"], name].append(row[name])
    return {key: sorted(group) for key, group in values.items()}


def _build_mesh(dataset: str) -> tuple[dict, dict]:
    endpoints = {
        row["elem_id"]: (row["node_i"], row["node_j"])
        for row in read_rows(dataset, "beam_links")
    }
    links = {
        link: nodes
        for link, nodes in sorted(endpoints.items())
        if None not in nodes and nodes[0] != nodes[1]
    }
    links_by_node = defaultdict(set)
    for link, nodes in links.items():
        for node in nodes:
            links_by_node[node].add(link)
    return links, links_by_node


def _connected_components(links: dict, links_by_node: dict, can_traverse):
    visited = set()
    for start in links:
        component, frontier = set(), {start} - visited
        while frontier:
            component |= frontier
            nodes = {
                node
                for link in frontier
                for node in links[link]
                if can_traverse(links_by_node[node])
            }
            frontier = {
                link for node in nodes for link in links_by_node[node]
            } - component
        visited |= component
        if component:
            yield component, {node for link in component for node in links[link]}


def beam_frames(dataset):
    links, links_by_node = _build_mesh(dataset)
    for frame, nodes in _connected_components(links, links_by_node, bool):
        frame_summary = (
            min(frame),
            len(frame),
            len(nodes),
            sum(len(links_by_node[node]) == 1 for node in nodes),
        )
        yield from ((link, *frame_summary) for link in frame)


def beam_member_envelope(dataset):
    (links, links_by_node), values = _build_mesh(dataset), values_by_element(dataset)
    for member, nodes in _connected_components(
        links, links_by_node, lambda incident_links: len(incident_links) == 2
    ):
        maxima = (
            max(
                (
                    value
                    for link in member
                    for end in "ij"
                    for value in values.get((link, stem + end), ())
                ),
                default=None,
            )
            for stem in ("as1t", "as1b", "asw1")
        )
        yield min(member), len(member), all(
            len(links_by_node[node]) == 2 for node in nodes
        ), *maxima


def beam_member_diagram(dataset):
    (links, links_by_node), values = _build_mesh(dataset), values_by_element(dataset)
    for member, _ in _connected_components(
        links, links_by_node, lambda incident_links: len(incident_links) == 2
    ):
        member_id = min(member)
        endpoints = [
            (link, node)
            for link in sorted(member)
            for node in links[link]
            if len(links_by_node[node]) != 2
        ]
        link, from_node = (
            endpoints[0] if endpoints else (member_id, links[member_id][0])
        )
        for position in range(1, len(member) + 1):
            max_as1t = {
                node: values.get((link, f"as1t{end}"), [None])[-1]
                for node, end in zip(links[link], "ij")
            }
            (to_node,) = max_as1t.keys() - {from_node}
            yield link, member_id, position, from_node, to_node, max_as1t[
                from_node
            ], max_as1t[to_node]
            link, from_node = (
                next(
                    (other for other in links_by_node[to_node] if other != link), None
                ),
                to_node,
            )


def covering_load_sets(dataset, picks: int = 20):
    candidates = defaultdict(list)
    for row in read_rows(dataset, "result_rows"):
        for name in AREAS:
            if None not in (row["elem_id"], row["set_n"], row[name]) and row[name] > 0:
                candidates[row["elem_id"], name].append((row[name], row["set_n"]))
    coverage = defaultdict(set)
    for target, records in candidates.items():
        max_value, _ = max(records)
        for load_set in {load_set for value, load_set in records if value == max_value}:
            coverage[load_set].add(target)
    covered = set()
    for rank in range(1, picks + 1):
        if len(covered) < len(candidates):
            best_set = max(
                sorted(coverage), key=lambda load_set: len(coverage[load_set] - covered)
            )
            yield rank, best_set, len(coverage[best_set] - covered), len(
                coverage[best_set] | covered
            ) / len(candidates)
            covered |= coverage[best_set]

"""Plain Python reference implementations that compute expected CSV, archive and network results."""

import csv
import hashlib
import heapq
import io
import re
import zipfile
from collections import Counter, defaultdict

import numpy as np
from pandas._libs.parsers import STR_NA_VALUES

from tests.support import read_input_rows

csv.field_size_limit(1 << 30)

FLIGHTS_HEADER = ["Flight", "Orgin", "Dept", "Stops", "Price"]


def fields(record):
    return next(csv.reader(io.StringIO(record, newline="")))


def split_csv_records(text):
    """Split text into raw, non-blank records using the csv module's record boundaries."""
    records, buffer = [], []

    def iter_lines():
        for line in io.StringIO(text, newline=""):
            buffer.append(line)
            yield line
        buffer.append("")

    for row in csv.reader(iter_lines()):
        if row:
            records.append("".join(buffer[:-1]) + buffer[-1].rstrip("\r\n"))
        buffer.clear()
    return records


def present(text):
    return None if text is None or text in STR_NA_VALUES else text


def filled(text):
    return "unknown" if present(text) is None else text


def as_integer(text):
    if (
        text is not None
        and re.fullmatch("[+-]?[0-9]+", text)
        and -(2**63) <= int(text) < 2**63
    ):
        return int(text)
    return None


def as_number(text):
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return float(text) if text is not None and re.fullmatch(pattern, text) else None


def is_boolean(text):
    return text is not None and text.lower() in ("true", "false")


def infer_column_type(values):
    if not values:
        return "string"
    if all(as_integer(value) is not None for value in values):
        return "bigint"
    if all(map(is_boolean, values)):
        return "boolean"
    return (
        "double"
        if all(v is None or as_number(v) is not None for v in values)
        else "string"
    )


def fill_missing_text(values):
    if all(value is None or is_boolean(value) for value in values):
        values = [value and value.capitalize() for value in values]
    return [filled(value) for value in values]


def is_top_level_csv(name):
    return name.endswith(".csv") and "/" not in name


def table_name(name):
    return "".join(c for c in name.split(".")[0] if c.isascii() and c.isalnum())


def read_csv_files(data_dir):
    """Yield (file name, header names, {record ID: fields}) for each file with a header."""
    records = defaultdict(dict)
    for record_id, file_id, record in read_input_rows(data_dir, "csv_records"):
        if record:
            records[file_id][record_id] = fields(record)
    for file_id, name, header in read_input_rows(data_dir, "csv_files"):
        if header is not None:
            yield name, fields(header.removeprefix("\ufeff")), records[file_id]


def read_csv_columns(data_dir):
    """Yield (file name, position, values) for each header column."""
    for name, header, records in read_csv_files(data_dir):
        for i in range(len(header)):
            padded = (row + [None] * len(header) for row in records.values())
            yield name, i + 1, [present(row[i]) for row in padded]


def find_files_with_extra_fields(data_dir):
    return {
        name
        for name, header, records in read_csv_files(data_dir)
        if any(len(row) > len(header) for row in records.values())
    }


def table_names(data_dir):
    names = [
        name
        for _, name, _ in read_input_rows(data_dir, "csv_files")
        if is_top_level_csv(name)
    ]
    name_counts = Counter(table_name(name).lower() for name in names)
    for name in names:
        table, stem = table_name(name), name[:-4]
        status = (
            "empty"
            if not table
            else "clash" if name_counts[table.lower()] > 1 else "ok"
        )
        stem_table = table_name(stem.replace(".", ""))
        yield name, f"{stem}.parquet", table, stem_table, f"{table}_external", status


def scan_csv_files(data_dir):
    rejected_files = find_files_with_extra_fields(data_dir)
    for name, header, records in read_csv_files(data_dir):
        column_names = []
        for i, column in enumerate(header):
            duplicates = header[:i].count(column)
            column_names.append(
                f"Unnamed: {i}"
                if not column
                else f"{column}.{duplicates}" if duplicates else column
            )
        if name not in rejected_files:
            for row in records.values():
                padded = row + [""] * (len(column_names) - len(row))
                yield name, column_names, [field or None for field in padded]


def count_missing_values(data_dir):
    for name, position, values in read_csv_columns(data_dir):
        yield name, position, len(values), values.count(None), len(set(values) - {None})


def infer_column_types(data_dir):
    for name, position, values in read_csv_columns(data_dir):
        yield name, position, infer_column_type(values), None in values


def count_text_values(data_dir):
    for name, position, values in read_csv_columns(data_dir):
        if infer_column_type(values) == "string":
            yield from (
                (name, position, *count)
                for count in Counter(fill_missing_text(values)).items()
            )


def compute_stored_column_totals(data_dir):
    valid_files = {
        row[0] for row in table_names(data_dir) if row[-1] == "ok"
    } - find_files_with_extra_fields(data_dir)
    for name, position, values in read_csv_columns(data_dir):
        if name not in valid_files:
            continue
        dtype = infer_column_type(values)
        parse = {"bigint": as_integer, "double": as_number}.get(dtype)
        numbers = [parse(value) for value in values if parse and value is not None]
        null_count = 0 if dtype == "string" else values.count(None)
        unknown_count = (
            fill_missing_text(values).count("unknown") if dtype == "string" else 0
        )
        column_sum = float(sum(numbers)) if numbers else None
        yield table_name(name), position, dtype, len(
            values
        ), null_count, unknown_count, column_sum


def compute_append_outcomes(data_dir):
    files = {
        name: (header, records) for name, header, records in read_csv_files(data_dir)
    }
    columns = defaultdict(list)
    for name, _, values in read_csv_columns(data_dir):
        columns[name].append(values)
    rejected_files = find_files_with_extra_fields(data_dir)
    schemas = {}
    totals = defaultdict(Counter)
    outcomes = []
    for file_id, name, _ in sorted(read_input_rows(data_dir, "csv_files")):
        if not is_top_level_csv(name):
            continue
        table = table_name(name.removesuffix(".csv").replace(".", "")).lower()
        types = [infer_column_type(values) for values in columns[name]]
        if name not in files or name in rejected_files:
            types, status = None, "malformed"
        elif not table:
            status = "unnamed"
        elif any(
            dtype == "double" and None in values
            for dtype, values in zip(types, columns[name])
        ):
            status = "incomplete"
        elif (
            schemas.setdefault(table, schema := sorted(zip(files[name][0], types)))
            != schema
        ):
            status = "mismatch"
        else:
            status = "appended"
            string_columns = [
                fill_missing_text(v)
                for dtype, v in zip(types, columns[name])
                if dtype == "string"
            ]
            unknown_count = sum(values.count("unknown") for values in string_columns)
            totals[table].update(rows=len(files[name][1]), unknown=unknown_count)
        outcomes.append((file_id, name, table, types, status))
    for *outcome, status in outcomes:
        table_totals = totals[outcome[2]] if status == "appended" else {}
        yield *outcome, status, table_totals.get("rows"), table_totals.get("unknown")


def validate_records(data_dir):
    for _, header, records in read_csv_files(data_dir):
        for record_id, row in records.items() if header == FLIGHTS_HEADER else ():
            *text_fields, stops, price = map(present, (row + [None] * 5)[:5])
            if len(row) > 5:
                yield record_id, "overlong", *[None] * 5
            elif stops is not None and as_integer(stops) is None:
                yield record_id, "bad_stops", *[None] * 5
            elif price is not None and as_integer(price) is None:
                yield record_id, "bad_price", *[None] * 5
            else:
                yield record_id, "ok", *map(filled, text_fields), as_integer(
                    stops
                ), as_integer(price)


def read_archive_members(data_dir):
    """Yield (archive ID, {name: bytes}) for each archive, or (archive ID, None) if unreadable."""
    for archive_id, _, content in sorted(read_input_rows(data_dir, "dataset_archives")):
        try:
            with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
                files = [entry for entry in archive.infolist() if not entry.is_dir()]
                yield archive_id, {
                    entry.filename: archive.read(entry) for entry in files
                }
        except zipfile.BadZipFile:
            yield archive_id, None


def build_manifest(data_dir):
    for archive_id, members in read_archive_members(data_dir):
        if members is None:
            yield archive_id, "", "unreadable", None, None
        for name, data in (members or {}).items():
            if name.startswith("/") or ".." in name.split("/"):
                yield archive_id, name, "refused", None, None
            else:
                yield archive_id, name, "extracted", len(data), hashlib.sha256(
                    data
                ).hexdigest()


def read_csv_members(data_dir):
    """Yield (archive ID, member name, text) for each non-empty top-level CSV member."""
    for archive_id, members in read_archive_members(data_dir):
        for name, data in (members or {}).items():
            if is_top_level_csv(name) and data:
                yield archive_id, name, data.decode("utf-8-sig")


def read_dataset_rows(data_dir, member_name):
    """Yield (archive ID, {header name: text}) for each row in members named ``member_name``."""
    for archive_id, name, text in read_csv_members(data_dir):
        if name == member_name:
            header, *rows = filter(None, csv.reader(io.StringIO(text, newline="")))
            yield from (
                (archive_id, dict(zip(header, row)))
                for row in rows
                if len(row) <= len(header)
            )


def build_dataset_fact(data_dir):
    airports_by_code = defaultdict(list)
    for _, row in read_dataset_rows(data_dir, "AirPorts.csv"):
        airport = [
            filled(row.get(name))
            for name in ("airport", "iata", "Country", "City", "State")
        ]
        airports_by_code[airport[1]].append(airport)
    for _, row in read_dataset_rows(data_dir, "Flights(2).csv"):
        measures = as_number(row.get("Stops")), as_number(row.get("Price"))
        for origin in airports_by_code[filled(row.get("Orgin"))]:
            for destination in airports_by_code[filled(row.get("Dept"))]:
                yield filled(row.get("Flight")), *origin, *destination, *measures


def diff_editions(data_dir):
    new_flights = [
        tuple(filled(row.get(name)) for name in FLIGHTS_HEADER[:3])
        + tuple(as_number(row.get(name)) for name in FLIGHTS_HEADER[3:])
        for _, row in read_dataset_rows(data_dir, "Flights(2).csv")
    ]
    old_flights = [
        (*("unknown" if text is None else text for text in row[:3]), *row[3:5])
        for row in read_input_rows(data_dir, "flights")
    ]
    old_airports = [
        tuple("unknown" if text is None else text for text in row)
        for row in read_input_rows(data_dir, "airports")
    ]
    new_airports = [
        tuple(
            filled(row.get(name))
            for name in ("iata", "airport", "City", "State", "Country")
        )
        for _, row in read_dataset_rows(data_dir, "AirPorts.csv")
    ]
    for table, code_index, old, new in [
        ("Flights2", 1, Counter(old_flights), Counter(new_flights)),
        ("AirPorts", 0, Counter(old_airports), Counter(new_airports)),
    ]:
        counts = defaultdict(lambda: [0, 0, 0])
        for i, row_counts in enumerate((old, new, old & new)):
            for row, count in row_counts.items():
                counts[row[code_index]][i] += count
        for code, (before, after, unchanged) in counts.items():
            status = "same" if before == after == unchanged else "changed"
            status = "added" if not before else "removed" if not after else status
            yield table, code, before, after, unchanged, status


def read_archived_flights(data_dir):
    for archive_id, row in read_dataset_rows(data_dir, "Flights(2).csv"):
        text_fields = (filled(row.get(name)) for name in FLIGHTS_HEADER[:3])
        yield archive_id, *text_fields, as_integer(row.get("Stops")), as_integer(
            row.get("Price")
        )


def detect_schema_drift(data_dir):
    archives_by_header = defaultdict(list)
    baselines = {}
    for archive_id, name, text in read_csv_members(data_dir):
        header = text.split("\n")[0].removesuffix("\r")
        archives_by_header[name, header].append(archive_id)
        baselines.setdefault(name, fields(header))
    for (name, header), ids in archives_by_header.items():
        columns = fields(header)
        baseline = baselines[name]
        checks = {
            "same": columns == baseline,
            "reordered": set(columns) == set(baseline),
            "added": set(columns) > set(baseline),
            "dropped": set(columns) < set(baseline),
            "changed": True,
        }
        yield name, header, len(ids), min(ids), next(
            status for status, matches in checks.items() if matches
        )


def build_flight_network(data_dir):
    """Return airport codes as nodes, and their flights as (origin, destination, price) edges."""
    nodes = {row[0] for row in read_input_rows(data_dir, "airports")} - {None}
    flights = (
        (a, b, price) for _, a, b, _, price, _ in read_input_rows(data_dir, "flights")
    )
    return nodes, [
        (a, b, price) for a, b, price in flights if a != b and {a, b} <= nodes
    ]


def find_shortest_paths(edges, sources):
    """Run multi-source Dijkstra and return {node: (cost, legs)}."""
    adjacency = defaultdict(list)
    for origin, destination, cost in edges:
        adjacency[origin].append((destination, cost))
    distances = {}
    queue = [(0, 0, source) for source in sorted(sources)]
    while queue:
        cost, legs, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = cost, legs
            for neighbour, price in adjacency[node]:
                heapq.heappush(queue, (cost + price, legs + 1, neighbour))
    return distances


def find_connected_components(data_dir):
    nodes, edges = build_flight_network(data_dir)
    components = {node: {node} for node in nodes}
    for a, b, _ in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    labels = {
        id(members): min(members)
        for members in {id(c): c for c in components.values()}.values()
    }
    return [
        (node, labels[id(components[node])], len(components[node])) for node in nodes
    ]


def compute_pagerank(data_dir):
    """Compute the PageRank fixed point by solving its linear system directly."""
    nodes, edges = build_flight_network(data_dir)
    if not nodes:
        return {}
    index = {node: i for i, node in enumerate(nodes)}
    num_nodes = len(nodes)
    weights = np.zeros((num_nodes, num_nodes))
    for origin, destination, _ in edges:
        weights[index[destination], index[origin]] += 1
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(num_nodes) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(nodes, np.linalg.solve(coefficients, np.full(num_nodes, 0.15 / num_nodes)))
    )


def parse_flights_files(data_dir):
    """Yield (file ID, name, typed rows) per flights CSV, with None as the rows if any is invalid."""
    results_by_id = {
        record_id: result for record_id, *result in validate_records(data_dir)
    }
    files = {
        name: (header, records) for name, header, records in read_csv_files(data_dir)
    }
    for file_id, name, _ in sorted(read_input_rows(data_dir, "csv_files")):
        if name in files and files[name][0] == FLIGHTS_HEADER:
            results = [results_by_id[record_id] for record_id in files[name][1]]
            is_valid = all(status == "ok" for status, *_ in results)
            yield file_id, name, [row for _, *row in results] if is_valid else None


def total(prices):
    non_null_prices = [price for price in prices if price is not None]
    return sum(non_null_prices) if non_null_prices else None


def simulate_reload_attempts(data_dir):
    stored_totals = None, None, None
    for file_id, _, rows in parse_flights_files(data_dir):
        if rows is not None:
            unknown_count = sum(row.count("unknown") for row in rows)
            stored_totals = len(rows), unknown_count, total(row[4] for row in rows)
        for source in ("lake", "external"):
            yield file_id, source, rows is not None, *stored_totals


def read_archived_edition(data_dir):
    """Return the archived flights as (origin, destination, price), and the airport codes."""
    flights = [
        (filled(row.get("Orgin")), filled(row.get("Dept")), as_number(row.get("Price")))
        for _, row in read_dataset_rows(data_dir, "Flights(2).csv")
    ]
    return flights, [
        filled(row.get("iata"))
        for _, row in read_dataset_rows(data_dir, "AirPorts.csv")
    ]


def compute_totals_by_code(flights, codes):
    """Return {(table, code): (row count, total price)} for an edition's three tables."""
    code_counts = Counter(codes)
    prices = defaultdict(list)
    for code in codes:
        prices["airports", code].append(None)
    for origin, destination, price in flights:
        prices["flights2", origin].append(price)
        prices["fact_flights", origin] += (
            [price] * code_counts[origin] * code_counts[destination]
        )
    return {
        key: (len(values), total(values)) for key, values in prices.items() if values
    }


def count_flights_by_append_stage(data_dir):
    if not {"Flights(2).csv", "AirPorts.csv"} <= {
        name for _, name, _ in read_csv_members(data_dir)
    }:
        return
    flights, codes = read_archived_edition(data_dir)
    rows_per_file = (
        rows or []
        for _, name, rows in parse_flights_files(data_dir)
        if is_top_level_csv(name)
    )
    appended = [(row[1], row[2], row[4]) for rows in rows_per_file for row in rows]
    for stage, rows in (("loaded", flights), ("appended", flights + appended)):
        totals = compute_totals_by_code(rows, codes)
        for (table, code), (count, _) in totals.items():
            if table == "flights2":
                yield stage, code, count, *totals.get(("fact_flights", code), (0, None))


def compute_totals_by_promotion_stage(data_dir):
    def fill_null_code(text):
        return "unknown" if text is None else text

    flights = [
        (fill_null_code(row[1]), fill_null_code(row[2]), row[4])
        for row in read_input_rows(data_dir, "flights")
    ]
    old = compute_totals_by_code(
        flights,
        [fill_null_code(row[0]) for row in read_input_rows(data_dir, "airports")],
    )
    new = compute_totals_by_code(*read_archived_edition(data_dir))
    promoted = new if any(table == "fact_flights" for table, _ in new) else old
    for stage, totals in (("staged", old), ("promoted", promoted), ("restored", old)):
        yield from ((stage, *key, *metrics) for key, metrics in totals.items())

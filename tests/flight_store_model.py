"""A plain-Python, line-by-line replay of the loader rules, used as a test model.

It applies the files one line at a time against in-memory tables, exactly in
file and line order, and so states the expected outcome independently of the
set-based Spark implementation.
"""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections import Counter, defaultdict

_WHOLE = re.compile(r"-?[0-9]+")
_TIME = re.compile(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})")


def whole(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not _WHOLE.fullmatch(t):
        return None
    v = int(t)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def parse_time(text):
    m = _TIME.fullmatch(text or "")
    if not m:
        return None
    try:
        return dt.datetime(*[int(g) for g in m.groups()])
    except ValueError:
        return None


def kind_of(file_name):
    m = re.search(r"_([^_]*)\.csv$", file_name)
    return m.group(1) if m else ""


class Store:
    def __init__(self, airports, aircraft, flights, passengers, reservations):
        self.airports = {r["airport_code"]: r for r in airports}
        self.aircraft = {r["aircraft_id"]: r for r in aircraft}
        self.flights = {r["flight_id"]: r for r in flights}
        self.passengers = {}
        for r in passengers:
            self.passengers.setdefault(r["passenger_id"], r)
        self.passenger_rows = list(passengers)
        self.reservations = [dict(r) for r in reservations]

    def copy(self):
        s = Store([], [], [], [], [])
        s.airports = dict(self.airports)
        s.aircraft = dict(self.aircraft)
        s.flights = dict(self.flights)
        s.passengers = dict(self.passengers)
        s.passenger_rows = list(self.passenger_rows)
        s.reservations = [dict(r) for r in self.reservations]
        return s


def _airport_file(s, rows):
    bad = set()
    seen = set()
    for f in rows:
        if len(f) != 4:
            bad.add("layout")
            continue
        code, name, country, flag = f
        if flag.lower() not in ("true", "false"):
            bad.add("bad_flag")
        if len(code) != 3 or code != code.upper():
            bad.add("bad_code")
        if not name or len(name) > 255:
            bad.add("bad_name")
        if not country or len(country) > 255:
            bad.add("bad_country")
        if code in seen:
            bad.add("duplicate_code")
        elif code in s.airports:
            bad.add("existing_code")
        seen.add(code)
        s.airports[code] = {"airport_code": code, "airport_name": name,
                            "airport_country": country, "international": flag.lower() == "true"}
    return bad


def _aircraft_file(s, rows):
    bad = set()
    seen = set()
    for f in rows:
        if len(f) != 4:
            bad.add("layout")
            continue
        aid, airline, model, cap = f
        c = whole(cap)
        if c is None or c < 0 or c > 2 ** 31 - 1:
            bad.add("bad_capacity")
        if not aid or len(aid) > 64:
            bad.add("bad_id")
        if not airline or len(airline) > 255:
            bad.add("bad_airline")
        if not model or len(model) > 255:
            bad.add("bad_model")
        if aid in seen:
            bad.add("duplicate_id")
        elif aid in s.aircraft:
            bad.add("existing_id")
        seen.add(aid)
        s.aircraft[aid] = {"aircraft_id": aid, "airline_name": airline, "model_name": model,
                           "seating_capacity": c}
    return bad


def _booked(s, flight_id):
    return sum(1 for r in s.reservations if r["flight_id"] == flight_id)


def _flight_file(s, rows):
    bad = set()
    written = set()
    for f in rows:
        action = f[0].strip(" ").upper()
        ok = (action == "DELETE" and len(f) == 2) or (action in ("CREATE", "UPDATE") and len(f) == 8)
        if not ok:
            bad.add("layout")
            continue
        fid = whole(f[1])
        if fid is None:
            bad.add("bad_flight_id")
            continue
        live = fid in s.flights
        if action == "DELETE":
            if live:
                if _booked(s, fid) > 0:
                    bad.add("delete_restrict")
                del s.flights[fid]
                written.discard(fid)
            continue
        _, _, airline, src, dst, dep_t, arr_t, aid = f
        dep, arr = parse_time(dep_t), parse_time(arr_t)
        if dep is None or arr is None:
            bad.add("bad_time")
            continue
        if action == "UPDATE" and not live:
            continue
        if action == "CREATE" and live:
            bad.add("create_live")
        if "" in (airline, src, dst, aid, dep_t, arr_t):
            bad.add("empty_field")
        a1, a2 = s.airports.get(src), s.airports.get(dst)
        if a1 is None or a2 is None:
            bad.add("unknown_airport")
        plane = s.aircraft.get(aid)
        if plane is None:
            bad.add("unknown_aircraft")
        if src == dst:
            bad.add("same_airports")
        if not dep < arr:
            bad.add("departure_not_before_arrival")
        if plane is not None and plane["airline_name"] != airline:
            bad.add("airline_mismatch")
        if a1 is not None and a2 is not None and a1["airport_country"] != a2["airport_country"] \
                and not (a1["international"] and a2["international"]):
            bad.add("not_international")
        s.flights[fid] = {"flight_id": fid, "airline_name": airline, "source_airport": src,
                          "dest_airport": dst, "aircraft_id": aid, "departure_time": dep,
                          "arrival_time": arr}
        written.add(fid)
    # Rules on the final state, for every flight the file wrote.
    by_plane = defaultdict(list)
    for r in s.flights.values():
        by_plane[r["aircraft_id"]].append(r)
    for legs in by_plane.values():
        legs.sort(key=lambda r: (r["arrival_time"], r["flight_id"]))
    position = {}
    for plane, legs in by_plane.items():
        for i, r in enumerate(legs):
            position[r["flight_id"]] = (plane, i)
    hour = dt.timedelta(minutes=60)
    for fid in written:
        r = s.flights[fid]
        plane = s.aircraft.get(r["aircraft_id"])
        if plane is not None and _booked(s, fid) > plane["seating_capacity"]:
            bad.add("capacity")
        p, i = position[fid]
        legs = by_plane[p]
        if i > 0:
            prev = legs[i - 1]
            if r["departure_time"] - prev["arrival_time"] < hour or \
                    r["source_airport"] != prev["dest_airport"]:
                bad.add("previous_leg")
        if i + 1 < len(legs):
            nxt = legs[i + 1]
            if nxt["arrival_time"] - r["arrival_time"] < hour or \
                    nxt["source_airport"] != r["dest_airport"]:
                bad.add("next_leg")
    return bad


def _reservation_file(s, rows):
    bad = set()
    gained_flights, gained_people = set(), set()
    for f in rows:
        action = f[0].strip(" ").upper()
        if len(f) != 4 or action not in ("CREATE", "DELETE"):
            bad.add("layout")
            continue
        fid = whole(f[1])
        if fid is None:
            bad.add("bad_flight_id")
            continue
        pid, name = f[2], f[3]
        if action == "CREATE":
            if not name or len(name) > 255:
                bad.add("bad_name")
            if any(r["flight_id"] == fid and r["passenger_id"] == pid for r in s.reservations):
                bad.add("create_existing")
            if fid not in s.flights:
                bad.add("unknown_flight")
            if pid not in s.passengers:
                row = {"passenger_id": pid, "passenger_name": name}
                s.passengers[pid] = row
                s.passenger_rows.append(row)
            s.reservations.append({"flight_id": fid, "passenger_id": pid, "passenger_name": name})
            gained_flights.add(fid)
            gained_people.add(pid)
        else:
            s.reservations = [r for r in s.reservations
                              if not (r["flight_id"] == fid and r["passenger_id"] == pid
                                      and r["passenger_name"] == name)]
    counts = Counter(r["flight_id"] for r in s.reservations)
    for fid in gained_flights:
        fl = s.flights.get(fid)
        plane = s.aircraft.get(fl["aircraft_id"]) if fl else None
        if plane is not None and counts[fid] > plane["seating_capacity"]:
            bad.add("capacity")
    names = defaultdict(set)
    for r in s.reservations:
        if r["passenger_id"] in gained_people:
            names[r["passenger_id"]].add(r["passenger_name"])
    if any(len(v) > 1 for v in names.values()):
        bad.add("passenger_name")
    return bad


RULES = {"airports": _airport_file, "aircraft": _aircraft_file, "flights": _flight_file,
         "reservations": _reservation_file}


def replay(store: Store, lines, kinds):
    """Apply the files of ``kinds``; returns (final store, [(file, kind, accepted, reasons)])."""
    files = defaultdict(list)
    for r in lines:
        k = kind_of(r["file_name"])
        if k in kinds:
            files[r["file_name"]]  # a file of blank lines is a file too
        if k in kinds and r["line"].strip():
            files[r["file_name"]].append((r["line_no"], next(csv.reader([r["line"]]))))
    report = []
    for name in sorted(files):
        rows = [f for _, f in sorted(files[name], key=lambda t: t[0])]
        trial = store.copy()
        bad = RULES[kind_of(name)](trial, rows)
        if not bad:
            store = trial
        report.append((name, kind_of(name), not bad, sorted(bad)))
    return store, report

"""Plain-Python statement of the monitoring rules, for checking the Spark plans."""

from __future__ import annotations

import math
from collections import defaultdict


def _hot(kind, temperature, threshold):
    return kind == "temperature" and temperature is not None and not math.isnan(temperature) and temperature >= threshold


def flags(readings, threshold=100.0, warning_us=10_000_000, alert_us=20_000_000):
    """readings: (rack, t_us, seq, kind, temperature); copies share seq. Returns warnings with is_alert."""
    by_rack = defaultdict(dict)
    for rack, t, seq, kind, temp in readings:
        by_rack[rack][seq] = (t, seq, kind, temp)
    out = []
    for rack, rows in by_rack.items():
        ordered = sorted(rows.values(), key=lambda r: (r[0], r[1]))
        warnings = []
        for p, r in zip(ordered, ordered[1:]):
            if _hot(p[2], p[3], threshold) and _hot(r[2], r[3], threshold) and r[0] - p[0] < warning_us:
                warnings.append((r[0], r[1], (p[3] + r[3]) / 2))
        prev = None
        for w in warnings:
            alert = prev is not None and w[0] - prev[0] < alert_us and prev[2] < w[2]
            out.append((rack, w[0], w[1], w[2], alert))
            prev = w
    return sorted(out)


def predecessors(readings):
    """Each reading's immediate predecessor seq within its rack, any distance."""
    by_rack = defaultdict(dict)
    for rack, t, seq, kind, temp in readings:
        by_rack[rack][seq] = (t, seq)
    out = []
    for rack, rows in by_rack.items():
        ordered = sorted(rows.values())
        out.extend((rack, r[1], p[1]) for p, r in zip(ordered, ordered[1:]))
    return sorted(out)


def incidents(flag_rows, alert_us=20_000_000):
    """flag_rows from ``flags``: (rack, t, seq, avg, is_alert). Runs of warnings linked within the bound."""
    by_rack = defaultdict(list)
    for rack, t, seq, avg, alert in flag_rows:
        by_rack[rack].append((t, seq, avg, alert))
    out = []
    for rack, ws in by_rack.items():
        ws.sort()
        current = None
        for i, (t, seq, avg, alert) in enumerate(ws):
            if i == 0 or t - ws[i - 1][0] >= alert_us:
                if current:
                    out.append(tuple(current))
                current = [rack, t, seq, t, 0, 0, avg]
            current[3] = t
            current[4] += 1
            current[5] += int(alert)
            current[6] = max(current[6], avg)
        if current:
            out.append(tuple(current))
    return sorted(out)

"""Plain-Python versions of order-dependent operators, which take one row after another."""

from collections import Counter


def plain_merge(rows, n_sources):
    """Releases ``(release_seq, v, sources)`` of rows ``(k, seq, v, amount)``, one row after another."""
    buffers, last, out = {}, {}, []
    for k, seq, v, amount in sorted(rows, key=lambda r: r[1]):
        buffers.setdefault(k, []).append((v, seq, amount))
        last[k] = v
        if sum(map(bool, buffers.values())) < n_sources:
            continue
        frontier, freed = min(last.values()), {}
        for source in sorted(buffers):
            for value, _, amount in (r for r in buffers[source] if r[0] <= frontier):
                freed.setdefault(value, {})[source] = amount
            buffers[source] = [r for r in buffers[source] if r[0] > frontier]
        out += [(seq, value, tuple(freed[value].items())) for value in freed]
    return Counter(out)

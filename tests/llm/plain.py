"""Pure-Python reference implementations of the operators, used to compute expected results."""

import hashlib
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence


def sha256(*parts: str) -> str:
    """Return the SHA-256 hex digest of the concatenated parts."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def spelling_groups(
    counts: Mapping[str, int], neighbours: Mapping[str, Collection[str]], ratio: int
) -> list[tuple]:
    """Return ``(word, form, root, n, n_near, form_n)`` rows, given each word's neighbours."""
    forms = {}
    for word, n in counts.items():
        best = min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        if best is not None and counts[best] >= ratio * n:
            forms[word] = best

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    ]


def leaf_hash(fields: Sequence) -> str:
    """Hash a row's length-prefixed fields."""
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def merkle_tree(nodes: Sequence[str], fanout: int) -> tuple[str, list[str]]:
    """Return the Merkle root and each leaf's proof as concatenated sibling hashes."""
    proofs, span = [""] * len(nodes), 1
    while len(nodes) > 1:
        for leaf in range(len(proofs)):
            ancestor = leaf // span
            start = ancestor - ancestor % fanout
            proofs[leaf] += "".join(
                [*nodes[start:ancestor], *nodes[ancestor + 1 : start + fanout]]
            )
        nodes = [
            sha256(*nodes[start : start + fanout])
            for start in range(0, len(nodes), fanout)
        ]
        span *= fanout
    return nodes[0], proofs


def expected_manifest(rows: Sequence[Sequence], fanout: int = 2) -> list[tuple]:
    """Map ``(doc_id, source, lang, ...)`` rows to ``(doc_id, leaf, subroot, root, proof hash)``."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append((row[0] is not None, row[0], leaf_hash(row)))
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    sorted_groups = [sorted(groups[lang]) for lang in langs]
    trees = [
        merkle_tree([leaf for *_, leaf in group], fanout) for group in sorted_groups
    ]
    root, upper_proofs = merkle_tree([subroot for subroot, _ in trees], fanout)
    return [
        (doc_id, leaf, subroot, root, sha256(proof, upper_proof))
        for group, (subroot, proofs), upper_proof in zip(
            sorted_groups, trees, upper_proofs
        )
        for (_, doc_id, leaf), proof in zip(group, proofs)
    ]

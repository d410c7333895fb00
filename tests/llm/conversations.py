"""Brute-force reference implementation of the prefix trie, using a dictionary of all prefixes."""

import hashlib
from collections import defaultdict


def members_by_prefix(conversations):
    """Map each prefix to the sorted IDs of the conversations that start with it, given {id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    return dict(members)


def brute_force_nodes(conversations):
    """Return one row per trie node.

    Each row holds the minimum member ID, depth, parent's minimum member ID, member count, child count, leaf count,
    bytes saved, and a digest of the IDs of the conversations that end at the node.
    """
    members = members_by_prefix(conversations)
    children = defaultdict(list)
    subtree_stats = {}
    rows = []
    for prefix in sorted(members, key=len, reverse=True):
        ids, child_stats = members[prefix], [
            subtree_stats[child] for child in children[prefix]
        ]
        node_saved_bytes = (len(ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        subtree_stats[prefix] = sum(
            leaves for leaves, _ in child_stats
        ) or 1, node_saved_bytes + sum(saved for _, saved in child_stats)
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        parent_min_id = members[prefix[:-1]][0] if prefix else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        rows.append(
            (
                ids[0],
                len(prefix),
                parent_min_id,
                len(ids),
                len(child_stats),
                *subtree_stats[prefix],
                digest,
            )
        )
        children[prefix[:-1]].append(prefix)
    return rows

"""An AVL tree with O(log n) ceiling search (the smallest key at or above a lower bound)."""

from __future__ import annotations

from typing import Any, NamedTuple


class _Node(NamedTuple):
    left: _Node | None
    key: Any
    right: _Node | None
    height: int


class BalancedTree:
    """An ordered collection of keys."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        """The number of nodes on the longest root-to-leaf path."""
        return _height(self._root)

    def add(self, key: Any) -> None:
        """Insert a key."""
        self._root = _insert(self._root, key)

    def pop_at_least(self, lower_bound: Any) -> Any:
        """Remove and return the smallest key >= `lower_bound`, or return None if there is none."""
        key, self._root = _pop_ceiling(self._root, lower_bound)
        return key


def _insert(node: _Node | None, key: Any) -> _Node:
    if node is None:
        return _make_node(None, key, None)
    if key < node.key:
        return _rebalance(_insert(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _insert(node.right, key))


def _pop_ceiling(node: _Node | None, lower_bound: Any) -> tuple[Any, _Node | None]:
    if node is None:
        return None, None
    if node.key < lower_bound:
        key, right = _pop_ceiling(node.right, lower_bound)
        return key, _rebalance(node.left, node.key, right)
    key, left = _pop_ceiling(node.left, lower_bound)
    if key is not None:
        return key, _rebalance(left, node.key, node.right)
    successor, right = _pop_ceiling(node.right, lower_bound)
    return node.key, left if successor is None else _rebalance(left, successor, right)


def _rebalance(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    """Build a balanced node, rotating if needed. Subtree heights must differ by at most two."""
    if _height(left) > _height(right) + 1:
        if _height(left.left) >= _height(inner := left.right):
            return _make_node(left.left, left.key, _make_node(inner, key, right))
        new_left = _make_node(left.left, left.key, inner.left)
        return _make_node(new_left, inner.key, _make_node(inner.right, key, right))
    if _height(right) > _height(left) + 1:
        if _height(right.right) >= _height(inner := right.left):
            return _make_node(_make_node(left, key, inner), right.key, right.right)
        new_right = _make_node(inner.right, right.key, right.right)
        return _make_node(_make_node(left, key, inner.left), inner.key, new_right)
    return _make_node(left, key, right)


def _make_node(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _height(node: _Node | None) -> int:
    return node.height if node else 0

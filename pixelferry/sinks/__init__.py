"""Distributed writers that never overwrite or delete output committed by a previous run."""

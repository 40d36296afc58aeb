"""Merge publisher corrections issued between releases, track their history and reconstruct earlier states."""

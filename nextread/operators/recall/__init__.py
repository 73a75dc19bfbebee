"""Candidate generation: article similarity, per-user candidate lists and recall channel fusion."""

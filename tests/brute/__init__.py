"""Brute-force reference implementations in plain Python. They share no code with the library."""

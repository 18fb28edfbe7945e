"""Student events: JSON encoding, decoding with a quarantine, Structured
Streaming landing with idle stop and resume, and a log of the best
record of each student that stream results are computed from."""

"""Aircraft telemetry: batch loads, streaming jobs, and velocity and ground state models."""

"""Tables, message streams and scratch space."""

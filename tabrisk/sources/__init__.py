"""Reading input tables and storing outputs."""

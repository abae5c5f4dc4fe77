"""End-to-end batch jobs that exchange data through a shared workspace directory."""

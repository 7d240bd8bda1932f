"""Reading input tables and landed feed responses, and writing results safely."""

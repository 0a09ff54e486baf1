"""The lake layout and the refinement stages that move data through it."""

"""NumPy solvers and models used by the operators. Each works on input of bounded size."""

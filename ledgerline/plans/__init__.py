"""The marts, loads and reports, composed from the operators as lazy DataFrame plans."""

"""Extract the main text of web pages using a recurrent neural network that labels text blocks."""

from tremorlake.llm.cli import main

main()

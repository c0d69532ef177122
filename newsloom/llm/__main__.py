from newsloom.cli import main
from newsloom.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
